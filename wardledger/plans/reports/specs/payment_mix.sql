SELECT ['both', 'status', 'method', 'total'][grouping(payment_status, payment_method) + 1]
       AS breakdown,
       payment_status, payment_method,
       count(*) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS total_billed,
       sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(30, 2)
           AS outstanding_balance
FROM billing
GROUP BY CUBE (payment_status, payment_method)
