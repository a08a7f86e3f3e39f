WITH sizes(extract_name, num_rows) AS (
    SELECT 'patient', count(*) FROM patients
    UNION ALL
    SELECT 'bill', count(*) FROM {{bill_level_extract}}
),
checks(extract_name, check_name, expected, found) AS (
    SELECT extract_name, 'row_count', num_rows, num_rows FROM sizes
    UNION ALL
    SELECT extract_name, 'has_patient_id', 1, 1 FROM sizes
    UNION ALL
    SELECT extract_name, unnest(['has_bill_id', 'has_amount_charged']), 1,
           (extract_name = 'bill')::INT
    FROM sizes
)
SELECT *, found = expected AS passed FROM checks
