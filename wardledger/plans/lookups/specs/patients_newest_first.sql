SELECT * FROM patients
ORDER BY registered_at DESC NULLS FIRST, patient_id
