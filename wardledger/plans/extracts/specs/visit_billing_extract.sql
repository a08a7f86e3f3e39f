SELECT a.appointment_id, a.patient_id, a.doctor_id, scheduled_at::DATE AS visit_date,
       visit_type, visit_status, p.last_name AS patient_last_name, insurance_type,
       d.last_name AS doctor_last_name, department_name,
       count(bill_id) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS total_billed,
       sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(30, 2)
           AS outstanding_balance,
       'healthcare' AS source_schema, DATE '2025-06-30' AS extracted_date
FROM appointments a
LEFT JOIN patients p ON p.patient_id = a.patient_id
LEFT JOIN doctors d ON d.doctor_id = a.doctor_id
LEFT JOIN departments ON departments.department_id = d.department_id
LEFT JOIN billing ON billing.appointment_id = a.appointment_id
GROUP BY ALL
