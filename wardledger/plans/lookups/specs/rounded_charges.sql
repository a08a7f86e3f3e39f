SELECT bill_id, round(amount_charged, 1) AS cash_amount FROM billing
