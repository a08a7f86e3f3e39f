SELECT * FROM billing
