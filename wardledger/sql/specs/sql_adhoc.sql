WITH accounts AS (
    SELECT patient_id, insurance_type, lifetime_billed AS total_billed
    FROM {{patient_billing_extract}}
    WHERE lifetime_billed IS NOT NULL
)
SELECT *, avg(total_billed) OVER peers AS peer_mean
FROM accounts
WINDOW peers AS (PARTITION BY insurance_type)
QUALIFY (total_billed * 100)::HUGEINT * count(*) OVER peers
    > (sum(total_billed) OVER peers * 100)::HUGEINT
