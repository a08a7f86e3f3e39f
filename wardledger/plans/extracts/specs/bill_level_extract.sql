SELECT patient_id, first_name, last_name, date_of_birth::VARCHAR AS date_of_birth, gender,
       blood_group AS blood_type, email, phone, city, insurance_type,
       registered_at::VARCHAR AS registered_at,
       printf('BILL-%06d', bill_id) AS bill_id, 'APT-' || appointment_id AS appointment_id,
       amount_charged, insurance_paid, patient_paid, payment_status,
       bill_date::VARCHAR AS bill_date, payment_method,
       'healthcare' AS source_schema, '2025-06-30' AS extracted_date
FROM patients LEFT JOIN billing USING (patient_id)
