SELECT first_name, last_name, insurance_type, count(DISTINCT year(bill_date)) AS num_years
FROM patients LEFT JOIN billing USING (patient_id)
GROUP BY patient_id, first_name, last_name, insurance_type
