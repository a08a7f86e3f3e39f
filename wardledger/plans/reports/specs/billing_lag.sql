WITH lags AS (
    SELECT doctor_id, (min(bill_date) - scheduled_at::DATE)::INT AS days
    FROM appointments JOIN billing USING (appointment_id)
    GROUP BY appointment_id, doctor_id, scheduled_at
)
SELECT department_id,
       count(*) AS num_visits,
       count(*) FILTER (days > 30) AS over_30_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       avg(days) AS mean_days
FROM lags LEFT JOIN doctors USING (doctor_id)
WHERE days >= 0
GROUP BY department_id
