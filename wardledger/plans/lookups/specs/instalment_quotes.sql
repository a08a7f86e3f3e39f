SELECT bill_id,
       (sign(balance) * (((abs(balance) * 100)::HUGEINT + 1) // 3)::DECIMAL(30, 0) * 0.01)
           ::DECIMAL(18, 2) AS instalment,
       (balance - instalment - instalment)::DECIMAL(18, 2) AS last_instalment
FROM {{bills_by_balance}}
