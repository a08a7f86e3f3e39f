SELECT patient_id, date_of_birth::VARCHAR AS date_of_birth, registered_at::VARCHAR AS registered_at
FROM patients
