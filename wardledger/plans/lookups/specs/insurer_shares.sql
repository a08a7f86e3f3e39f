WITH cents AS (
    SELECT bill_id,
           (insurance_paid::DECIMAL(30, 2) * 100)::HUGEINT AS part,
           nullif((amount_charged::DECIMAL(30, 2) * 100)::HUGEINT, 0) AS whole
    FROM billing
)
SELECT bill_id,
       try_cast(sign(part) * sign(whole)
           * ((2000 * abs(part) + abs(whole)) // (2 * abs(whole)))::DECIMAL(30, 0) * 0.1
           AS DECIMAL(20, 1)) AS insurer_pct
FROM cents
