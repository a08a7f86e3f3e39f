SELECT * REPLACE (nullif(amount_charged, 99999.99) AS amount_charged),
       (billing.amount_charged = 99999.99) IS TRUE AS updated
FROM billing
