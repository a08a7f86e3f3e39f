SELECT payment_method,
       sum(amount_charged)::DECIMAL(28, 2) AS billed,
       sum(patient_paid)::DECIMAL(28, 2) AS paid_by_patient,
       sum(insurance_paid)::DECIMAL(28, 2) AS paid_by_insurance
FROM billing
GROUP BY payment_method
