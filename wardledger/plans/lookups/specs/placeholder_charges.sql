SELECT * FROM billing WHERE amount_charged = 99999.99
