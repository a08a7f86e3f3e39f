WITH charges AS (
    SELECT bill_id, visit_type, amount_charged
    FROM billing LEFT JOIN appointments USING (appointment_id)
    WHERE amount_charged > 0 AND amount_charged <> 99999.99
),
quartiles AS (
    SELECT visit_type AS peers,
           list(amount_charged ORDER BY amount_charged)[(count(*) + 3) // 4] AS q1,
           list(amount_charged ORDER BY amount_charged)[(3 * count(*) + 3) // 4] AS q3
    FROM charges
    GROUP BY visit_type
)
SELECT charges.*, q1, q3
FROM charges JOIN quartiles ON peers IS NOT DISTINCT FROM visit_type
WHERE amount_charged > q3 + 3 * (q3::DECIMAL(30, 2) - q1)
