WITH sizes(table_name, num_rows) AS (
    SELECT 'patients', count(*) FROM patients
    UNION ALL SELECT 'billing', count(*) FROM billing
    UNION ALL SELECT 'appointments', count(*) FROM appointments
    UNION ALL SELECT 'doctors', count(*) FROM doctors
    UNION ALL SELECT 'departments', count(*) FROM departments
)
SELECT table_name, num_rows, count(*)::INT AS num_cols
FROM sizes JOIN information_schema.columns USING (table_name)
GROUP BY table_name, num_rows
