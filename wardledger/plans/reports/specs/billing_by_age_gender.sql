WITH accounts AS (
    SELECT CASE WHEN date_of_birth <> DATE '1900-01-01' AND date_of_birth <= DATE '2025-06-30'
                THEN (20250630 - strftime(date_of_birth, '%Y%m%d')::INT) // 100000 * 10 END
                    AS age_band,
           gender, coalesce(lifetime_billed, 0) AS billed
    FROM {{patient_billing_extract}}
)
SELECT age_band, gender,
       count(*) AS num_patients,
       sum(billed)::DECIMAL(28, 2) AS total_billed,
       list(billed ORDER BY billed)[(count(*) + 1) // 2] AS median_billed
FROM accounts
GROUP BY age_band, gender
