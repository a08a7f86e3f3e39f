WITH accounts AS (
    SELECT patients.* EXCLUDE (blood_group),
           nullif(count(bill_id), 0) AS num_bills,
           sum(amount_charged)::DECIMAL(28, 2) AS lifetime_billed,
           sum(patient_paid)::DECIMAL(28, 2) AS paid_by_patient,
           sum(insurance_paid)::DECIMAL(28, 2) AS paid_by_insurance,
           sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid) AS balance,
           max(bill_date) AS latest,
           ((sum(patient_paid) + sum(insurance_paid)) * 100)::HUGEINT AS paid_cents,
           nullif((sum(amount_charged) * 100)::HUGEINT, 0) AS billed_cents
    FROM patients LEFT JOIN billing ON billing.patient_id = patients.patient_id
    GROUP BY ALL
)
SELECT * EXCLUDE (balance, latest, paid_cents, billed_cents),
       try_cast(sign(paid_cents) * sign(billed_cents)
           * ((2000 * abs(paid_cents) + abs(billed_cents)) // (2 * abs(billed_cents)))
               ::DECIMAL(30, 0)
           * 0.1 AS DECIMAL(20, 1)) AS recovery_rate_pct,
       balance::DECIMAL(30, 2) AS outstanding_balance,
       latest AS last_claim_date,
       'healthcare' AS source_schema,
       DATE '2025-06-30' AS extracted_date
FROM accounts
ORDER BY outstanding_balance DESC NULLS LAST, patient_id
