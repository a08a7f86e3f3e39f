SELECT * REPLACE (
    nullif(first_name, '') AS first_name,
    nullif(last_name, '') AS last_name,
    nullif(email, '') AS email,
    nullif(phone, '') AS phone,
    nullif(gender, '') AS gender,
    nullif(city, '') AS city,
    nullif(insurance_type, '') AS insurance_type
)
FROM {{patient_billing_extract}}
