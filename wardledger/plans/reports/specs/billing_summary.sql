SELECT patient_id,
       count(*) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS lifetime_billed,
       sum(patient_paid)::DECIMAL(28, 2) AS paid_by_patient,
       sum(insurance_paid)::DECIMAL(28, 2) AS paid_by_insurance
FROM billing
GROUP BY patient_id
ORDER BY patient_id NULLS LAST
