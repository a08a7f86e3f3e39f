SELECT bill_id,
       (nullif(amount_charged, 0)::DECIMAL(30, 2) - nullif(insurance_paid, 0))::DECIMAL(19, 2)
           AS remainder
FROM billing
