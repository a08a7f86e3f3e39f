SELECT param_set, bill_id, patient_id, amount_charged, payment_status, bill_date
FROM billing
JOIN (VALUES
    (1, 'pending', 500.00, DATE '2025-01-01'),
    (2, 'denied', 1000.50, DATE '2024-01-01'),
    (3, 'paid'' OR ''a''=''a', 0.00, DATE '2023-01-01')
) AS searches(param_set, status, min_amount, since)
    ON payment_status = status AND amount_charged >= min_amount AND bill_date >= since
