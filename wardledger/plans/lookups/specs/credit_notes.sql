SELECT bill_id, -abs(amount_charged) AS credit_amount FROM billing
