WITH sorted AS (
    SELECT *, unnest([
        'all_bills',
        CASE WHEN patient_id IS NULL THEN 'null_patient'
             WHEN patient_id IN (SELECT patient_id FROM patients) THEN 'in_extract'
             ELSE 'unknown_patient' END
    ]) AS bucket
    FROM billing
)
SELECT bucket,
       count(bill_id) AS num_bills,
       coalesce(sum(amount_charged), 0)::DECIMAL(28, 2) AS total_billed,
       coalesce(sum(patient_paid), 0)::DECIMAL(28, 2) AS paid_by_patient,
       coalesce(sum(insurance_paid), 0)::DECIMAL(28, 2) AS paid_by_insurance,
       coalesce(sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid), 0)
           ::DECIMAL(30, 2) AS outstanding_balance,
       (total_billed - paid_by_patient - paid_by_insurance - outstanding_balance)
           ::DECIMAL(30, 2) AS balance_gap
FROM unnest(['in_extract', 'unknown_patient', 'null_patient', 'all_bills']) AS buckets(bucket)
LEFT JOIN sorted USING (bucket)
GROUP BY bucket
