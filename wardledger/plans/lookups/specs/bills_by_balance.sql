SELECT bill_id,
       (amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(20, 2) AS balance
FROM billing
ORDER BY balance DESC NULLS LAST, bill_id
