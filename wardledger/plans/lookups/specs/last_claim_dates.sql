SELECT patient_id, max(bill_date) AS last_claim_date FROM billing GROUP BY patient_id
