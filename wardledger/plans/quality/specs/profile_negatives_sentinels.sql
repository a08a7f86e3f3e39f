WITH amounts AS (
    UNPIVOT billing ON amount_charged, insurance_paid, patient_paid
        INTO NAME column_name VALUE amount
)
SELECT column_name,
       count(amount) AS num_values,
       count(*) FILTER (amount < 0) AS num_negative,
       count(*) FILTER (amount = 99999.99) AS num_sentinel,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total,
       coalesce(sum(amount) FILTER (amount >= 0 AND amount <> 99999.99), 0)::DECIMAL(28, 2)
           AS total_without_defects
FROM unnest(['amount_charged', 'insurance_paid', 'patient_paid']) AS wanted(column_name)
LEFT JOIN amounts USING (column_name)
GROUP BY column_name
