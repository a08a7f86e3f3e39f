SELECT bill_id, billing.patient_id, first_name, last_name, insurance_type,
       amount_charged, insurance_paid, patient_paid, bill_date,
       if(patients.patient_id IS NULL, 'unmatched', 'export') AS destination,
       'healthcare' AS source_schema, DATE '2025-06-30' AS extracted_date
FROM billing LEFT JOIN patients ON patients.patient_id = billing.patient_id
