SELECT first_name, last_name, insurance_type, blood_group
FROM patients
WHERE blood_group IN ('O-', 'B-')
ORDER BY blood_group DESC, patient_id
