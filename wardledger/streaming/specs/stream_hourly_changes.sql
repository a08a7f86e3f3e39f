SELECT date_trunc('hour', changed_at) AS hour_start, change_type,
       count(*) AS num_changes,
       count(*) FILTER (epoch_us(received_at) - epoch_us(changed_at) > 3600000000) AS num_late,
       sum(amount_charged)::DECIMAL(28, 2) AS total_charged
FROM (SELECT DISTINCT * FROM billing_changes)
GROUP BY hour_start, change_type
