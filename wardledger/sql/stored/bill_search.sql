-- Bills of one status that reach an amount and are dated on or after a day.
SELECT bill_id, patient_id, amount_charged, payment_status, bill_date
FROM billing
WHERE payment_status = :status AND amount_charged >= :min_amount AND bill_date >= :since;
