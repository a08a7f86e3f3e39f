-- Each record but for headers, with its 21 values as a list if it is readable, and their names.
SELECT record_id, file_name,
       CASE WHEN regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){21}') THEN [
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
           FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)
       ] END AS fields,
       [
           'patient_id', 'first_name', 'last_name', 'date_of_birth', 'gender', 'blood_type',
           'email', 'phone', 'city', 'insurance_type', 'registered_at', 'bill_id',
           'appointment_id', 'amount_charged', 'insurance_paid', 'patient_paid',
           'payment_status', 'bill_date', 'payment_method', 'source_schema', 'extracted_date'
       ] AS field_names
FROM flat_records
WHERE starts_with(csv_text, 'patient_id,') IS NOT TRUE
