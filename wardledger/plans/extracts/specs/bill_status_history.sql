WITH flagged AS (
    SELECT *,
           change_type = 'delete'
               OR coalesce(lag(change_type) OVER bill, 'delete') = 'delete'
               OR payment_status IS DISTINCT FROM lag(payment_status) OVER bill AS is_break,
           row_number() OVER bill AS place,
           count(*) OVER (PARTITION BY bill_id) AS places
    FROM (SELECT DISTINCT * FROM billing_changes)
    WINDOW bill AS (PARTITION BY bill_id ORDER BY change_id)
)
SELECT change_id, bill_id, payment_status, changed_at AS valid_from,
       lead(changed_at) OVER breaks AS valid_to,
       coalesce(lead(place) OVER breaks, places + 1) - place AS num_changes
FROM flagged
WHERE is_break
WINDOW breaks AS (PARTITION BY bill_id ORDER BY change_id)
QUALIFY change_type <> 'delete'
