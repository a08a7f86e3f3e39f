SELECT first_name, last_name, insurance_type,
       coalesce(num_bills, 0) AS num_bills,
       coalesce(lifetime_billed, 0) AS total_billed
FROM {{patient_billing_extract}}
ORDER BY total_billed DESC, patient_id
LIMIT 10
