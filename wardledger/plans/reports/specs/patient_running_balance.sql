SELECT bill_id, patient_id, bill_date,
       row_number() OVER statement AS line_no,
       (amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(30, 2) AS balance,
       (sum(balance) OVER statement)::DECIMAL(30, 2) AS running_balance,
       (bill_date - lag(bill_date) OVER statement)::INT AS days_since_previous
FROM billing
WHERE patient_id IS NOT NULL
WINDOW statement AS (PARTITION BY patient_id ORDER BY bill_date NULLS LAST, bill_id)
