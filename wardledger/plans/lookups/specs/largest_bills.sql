SELECT * FROM billing
ORDER BY amount_charged DESC NULLS LAST, bill_id
LIMIT 10
