SELECT patient_id, last_name, bill_id, amount_charged
FROM patients LEFT JOIN billing USING (patient_id)
