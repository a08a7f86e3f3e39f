WITH members AS (
    SELECT patient_id, date_trunc('month', registered_at)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM patients
)
SELECT cohort_month, date_diff('month', cohort_month, bill_date)::INT AS months_since, cohort_size,
       count(DISTINCT patient_id) AS billed_patients,
       count(*) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS total_billed
FROM members JOIN billing USING (patient_id)
WHERE bill_date >= cohort_month
GROUP BY ALL
