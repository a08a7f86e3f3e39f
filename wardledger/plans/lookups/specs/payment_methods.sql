SELECT DISTINCT payment_method FROM billing
