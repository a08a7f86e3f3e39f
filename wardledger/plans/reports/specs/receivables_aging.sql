WITH bills AS (
    SELECT patient_id, DATE '2025-06-30' - bill_date AS age,
           amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid AS balance
    FROM billing
)
SELECT insurance_type,
       CASE WHEN age > 90 THEN 'over_90' WHEN age > 60 THEN '61-90' WHEN age > 30 THEN '31-60'
            WHEN age >= 0 THEN '0-30' WHEN age < 0 THEN 'future' ELSE 'undated' END AS age_bucket,
       count(*) AS num_bills,
       count(DISTINCT patient_id) AS num_patients,
       sum(balance)::DECIMAL(30, 2) AS amount_due
FROM bills LEFT JOIN patients USING (patient_id)
WHERE balance > 0
GROUP BY ALL
