SELECT * FROM billing WHERE amount_charged < 0
