WITH judged AS (
    SELECT record_id, file_name,
           CASE WHEN fields IS NULL THEN 'layout'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}')
                  OR list_bool_or([
                         NOT regexp_full_match(fields[place], '-?[0-9]{1,15}(\.[0-9]+)?')
                         FOR place IN [14, 15, 16]
                     ])
                  OR list_bool_or([
                         NOT regexp_full_match(fields[place], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                             OR fields[place] LIKE '0000%'
                             OR try_cast(fields[place] AS DATE) IS NULL
                         FOR place IN [4, 11, 18, 21] IF fields[place] IS NOT NULL
                     ])
                THEN 'value' END AS reject_reason,
           fields
    FROM {{flat_record_fields}}
)
SELECT record_id, file_name,
       f[1]::BIGINT AS patient_id, f[2] AS first_name, f[3] AS last_name,
       f[4]::DATE AS date_of_birth, f[5] AS gender, f[6] AS blood_type,
       f[7] AS email, f[8] AS phone, f[9] AS city,
       f[10] AS insurance_type, f[11]::DATE AS registered_at, f[12] AS bill_id,
       f[13] AS appointment_id, f[14]::DECIMAL(18, 2) AS amount_charged,
       f[15]::DECIMAL(18, 2) AS insurance_paid, f[16]::DECIMAL(18, 2) AS patient_paid,
       f[17] AS payment_status, f[18]::DATE AS bill_date, f[19] AS payment_method,
       f[20] AS source_schema, f[21]::DATE AS extracted_date, reject_reason
FROM (SELECT *, if(reject_reason IS NULL, fields, NULL) AS f FROM judged)
