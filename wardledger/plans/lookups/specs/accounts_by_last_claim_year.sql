SELECT year(last_claim_date)::INT AS claim_year, count(*) AS num_accounts
FROM {{last_claim_dates}}
GROUP BY claim_year
