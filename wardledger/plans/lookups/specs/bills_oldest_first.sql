SELECT * FROM billing
ORDER BY bill_date NULLS LAST, bill_id
