SELECT bill_id,
       coalesce(insurance_paid, 0) AS insurance_paid,
       coalesce(patient_paid, 0) AS patient_paid
FROM billing
