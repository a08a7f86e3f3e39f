WITH wanted AS (
    SELECT patient_id,
           unnest(['2024-09-30', '2024-12-31', '2025-03-31', '2025-06-30']::DATE[])
               AS extracted_date
    FROM patients
)
SELECT extracted_date, wanted.patient_id,
       nullif(count(bill_id), 0) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS lifetime_billed,
       sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(30, 2)
           AS outstanding_balance,
       max(bill_date) AS last_claim_date
FROM wanted
LEFT JOIN billing ON billing.patient_id = wanted.patient_id AND bill_date <= extracted_date
GROUP BY ALL
