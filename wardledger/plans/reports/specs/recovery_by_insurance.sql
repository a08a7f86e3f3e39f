WITH types AS (
    SELECT insurance_type,
           count(DISTINCT patient_id) AS num_patients,
           count(*) FILTER (bill_id IS NULL) AS patients_without_bills,
           count(bill_id) AS num_bills,
           sum(amount_charged)::DECIMAL(28, 2) AS total_billed,
           sum(patient_paid)::DECIMAL(28, 2) AS paid_by_patient,
           sum(insurance_paid)::DECIMAL(28, 2) AS paid_by_insurance,
           sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid) AS balance,
           ((sum(patient_paid) + sum(insurance_paid)) * 100)::HUGEINT AS paid_cents,
           nullif((sum(amount_charged) * 100)::HUGEINT, 0) AS billed_cents
    FROM patients LEFT JOIN billing USING (patient_id)
    GROUP BY insurance_type
)
SELECT * EXCLUDE (balance, paid_cents, billed_cents),
       try_cast(sign(paid_cents) * sign(billed_cents)
           * ((2000 * abs(paid_cents) + abs(billed_cents)) // (2 * abs(billed_cents)))
               ::DECIMAL(30, 0)
           * 0.1 AS DECIMAL(20, 1)) AS recovery_rate_pct,
       balance::DECIMAL(30, 2) AS outstanding_balance
FROM types
