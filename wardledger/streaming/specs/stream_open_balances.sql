SELECT patient_id, count(*) AS open_bills, sum(balance)::DECIMAL(30, 2) AS amount_due
FROM (
    SELECT patient_id, amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid AS balance
    FROM {{billing_merge}}
)
WHERE balance > 0
GROUP BY patient_id
