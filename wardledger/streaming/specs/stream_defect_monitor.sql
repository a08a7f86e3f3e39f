SELECT window_start,
       count(*) AS num_bills,
       count(*) FILTER (amount_charged IS NULL) AS num_missing,
       count(*) FILTER (amount_charged < 0) AS num_negative,
       count(*) FILTER (amount_charged = 99999.99) AS num_sentinel,
       (num_missing + num_negative + num_sentinel) / num_bills AS defect_rate
FROM (SELECT amount_charged, bill_date - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM billing)
WHERE window_start IS NOT NULL
GROUP BY window_start
