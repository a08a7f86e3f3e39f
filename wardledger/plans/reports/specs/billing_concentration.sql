WITH placed AS (
    SELECT lifetime_billed,
           10 * (row_number() OVER (ORDER BY lifetime_billed DESC, patient_id) - 1)
               // count(*) OVER () + 1 AS decile
    FROM {{patient_billing_extract}}
    WHERE lifetime_billed > 0
)
SELECT decile::INT AS decile,
       count(*) AS num_patients,
       sum(lifetime_billed)::DECIMAL(28, 2) AS total_billed,
       min(lifetime_billed) AS min_billed,
       max(lifetime_billed) AS max_billed,
       sum(sum(lifetime_billed)) OVER (ORDER BY decile) / sum(sum(lifetime_billed)) OVER ()
           AS cumulative_share
FROM placed
GROUP BY placed.decile
