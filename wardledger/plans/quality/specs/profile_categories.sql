WITH cells AS (
    SELECT unnest(['gender', 'city', 'insurance_type', 'blood_group']) AS column_name,
           unnest([gender, city, insurance_type, blood_group]) AS raw_value
    FROM patients
    UNION ALL
    SELECT unnest(['payment_status', 'payment_method']), unnest([payment_status, payment_method])
    FROM billing
),
counted AS (
    SELECT column_name, raw_value, count(*) AS num_rows,
           translate(trim(raw_value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')
               AS folded_value
    FROM cells
    GROUP BY column_name, raw_value
)
SELECT *, count(*) OVER (PARTITION BY column_name, folded_value) AS num_spellings FROM counted
