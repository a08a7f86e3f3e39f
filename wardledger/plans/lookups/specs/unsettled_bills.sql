SELECT * FROM billing WHERE payment_status IN ('pending', 'partial')
