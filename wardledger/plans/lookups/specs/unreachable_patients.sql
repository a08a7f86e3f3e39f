SELECT patient_id, first_name, last_name, city FROM patients WHERE email IS NULL AND phone IS NULL
