SELECT * FROM {{patient_billing_extract}}
