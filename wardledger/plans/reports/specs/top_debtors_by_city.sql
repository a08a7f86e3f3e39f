SELECT patient_id, city,
       (row_number() OVER (PARTITION BY city ORDER BY outstanding_balance DESC, patient_id))::INT
           AS city_rank,
       last_name, outstanding_balance,
       (sum(outstanding_balance) OVER (PARTITION BY city))::DECIMAL(30, 2) AS city_total
FROM {{patient_billing_extract}}
WHERE outstanding_balance > 0
QUALIFY city_rank <= 10
