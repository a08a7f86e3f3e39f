SELECT patient_id, last_name, num_bills, last_claim_date FROM {{patient_billing_extract}}
