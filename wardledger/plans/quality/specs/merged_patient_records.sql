WITH members AS (
    SELECT *, (coalesce(registered_at, DATE '-infinity'), patient_id) AS recency
    FROM {{duplicate_patient_groups}} JOIN patients USING (patient_id)
)
SELECT group_id AS patient_id,
       count(*) AS num_registrations,
       min(registered_at) AS registered_at,
       min(date_of_birth) AS date_of_birth,
       last(first_name ORDER BY recency) FILTER (trim(first_name, ' ') <> '') AS first_name,
       last(last_name ORDER BY recency) FILTER (trim(last_name, ' ') <> '') AS last_name,
       last(gender ORDER BY recency) FILTER (trim(gender, ' ') <> '') AS gender,
       last(city ORDER BY recency) FILTER (trim(city, ' ') <> '') AS city,
       last(insurance_type ORDER BY recency) FILTER (trim(insurance_type, ' ') <> '')
           AS insurance_type,
       last(blood_group ORDER BY recency) FILTER (trim(blood_group, ' ') <> '') AS blood_group,
       last(email ORDER BY recency) FILTER (contains(email, '@')) AS email,
       last(phone ORDER BY recency) FILTER (regexp_matches(phone, '[1-9]')) AS phone
FROM members
GROUP BY group_id
