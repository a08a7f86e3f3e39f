WITH bills AS (
    SELECT *, amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid AS balance
    FROM (
        SELECT *, true AS is_old FROM billing
        UNION ALL BY NAME
        SELECT *, false AS is_old FROM {{billing_merge}}
    )
)
SELECT patient_id,
       nullif(count(*) FILTER (is_old), 0) AS old_num_bills,
       nullif(count(*) FILTER (NOT is_old), 0) AS new_num_bills,
       (sum(amount_charged) FILTER (is_old))::DECIMAL(28, 2) AS old_lifetime_billed,
       (sum(amount_charged) FILTER (NOT is_old))::DECIMAL(28, 2) AS new_lifetime_billed,
       (sum(balance) FILTER (is_old))::DECIMAL(30, 2) AS old_outstanding_balance,
       (sum(balance) FILTER (NOT is_old))::DECIMAL(30, 2) AS new_outstanding_balance
FROM patients JOIN bills USING (patient_id)
GROUP BY patient_id
HAVING old_num_bills IS DISTINCT FROM new_num_bills
    OR old_lifetime_billed IS DISTINCT FROM new_lifetime_billed
    OR old_outstanding_balance IS DISTINCT FROM new_outstanding_balance
