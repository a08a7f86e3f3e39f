SELECT *, 'healthcare' AS source_schema, DATE '2025-06-30' AS extracted_date FROM patients
