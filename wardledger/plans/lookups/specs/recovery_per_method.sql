WITH cents AS (
    SELECT payment_method,
           ((paid_by_patient + paid_by_insurance) * 100)::HUGEINT AS part,
           nullif((billed * 100)::HUGEINT, 0) AS whole
    FROM {{payments_per_method}}
)
SELECT payment_method,
       try_cast(sign(part) * sign(whole)
           * ((2000 * abs(part) + abs(whole)) // (2 * abs(whole)))::DECIMAL(30, 0) * 0.1
           AS DECIMAL(20, 1)) AS recovery_rate_pct
FROM cents
