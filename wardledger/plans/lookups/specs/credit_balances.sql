SELECT patient_id,
       sum(amount_charged)::DECIMAL(28, 2) AS lifetime_billed,
       (coalesce(sum(patient_paid), 0) + coalesce(sum(insurance_paid), 0))::DECIMAL(30, 2)
           AS total_paid,
       (total_paid - lifetime_billed)::DECIMAL(30, 2) AS credit
FROM billing
WHERE patient_id IS NOT NULL
GROUP BY patient_id
HAVING credit > 0 AND count(patient_paid) + count(insurance_paid) > 0
