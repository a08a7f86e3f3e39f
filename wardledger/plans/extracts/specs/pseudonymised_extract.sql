-- With the made-up secret 'test-secret'.
WITH described AS (
    SELECT patient_id, gender, city,
           (floor(year(nullif(date_of_birth, DATE '1900-01-01')) / 10) * 10)::INT AS decade
    FROM patients
),
sized AS (
    SELECT *, count(*) OVER (PARTITION BY decade, gender, city) >= 5 AS common FROM described
),
judged AS (
    SELECT *, CASE
        WHEN common THEN 'nothing'
        WHEN count(*) OVER (PARTITION BY common, decade, gender) >= 5 THEN 'city'
        ELSE 'all'
    END AS withheld
    FROM sized
)
SELECT sha256('test-secret:' || patient_id) AS patient_token,
       if(withheld = 'all', NULL, decade) AS birth_decade,
       if(withheld = 'all', NULL, judged.gender) AS gender,
       if(withheld = 'nothing', judged.city, NULL) AS city,
       withheld, num_bills, lifetime_billed, outstanding_balance
FROM judged JOIN {{patient_billing_extract}} USING (patient_id)
