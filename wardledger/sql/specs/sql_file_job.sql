SELECT coalesce(num_bills, 0) AS num_bills,
       count(*) AS num_patients,
       coalesce(sum(lifetime_billed), 0)::DECIMAL(28, 2) AS total_billed
FROM {{patient_billing_extract}}
GROUP BY ALL
