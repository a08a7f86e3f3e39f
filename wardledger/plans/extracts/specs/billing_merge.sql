SELECT *, NULL::BIGINT AS last_change_id
FROM billing
WHERE bill_id NOT IN (SELECT bill_id FROM billing_changes)
UNION ALL
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id
FROM billing_changes
QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY change_id DESC) = 1
    AND change_type <> 'delete'
