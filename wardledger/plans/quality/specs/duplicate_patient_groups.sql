WITH RECURSIVE contacts AS (
    SELECT patient_id, date_of_birth,
           translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS address,
           regexp_replace(phone, '[^0-9]', '', 'g') AS digits
    FROM patients
    WHERE date_of_birth <> DATE '1900-01-01'
),
links AS (
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM contacts a JOIN contacts b USING (date_of_birth, address)
    WHERE contains(address, '@') AND one <> other
    UNION
    SELECT a.patient_id AS one, b.patient_id AS other
    FROM contacts a JOIN contacts b USING (date_of_birth, digits)
    WHERE trim(digits, '0') <> '' AND one <> other
),
reached(patient_id, relative) AS (
    SELECT one, one FROM links
    UNION
    SELECT other, relative FROM reached JOIN links ON one = patient_id WHERE relative < other
),
members AS (SELECT patient_id, min(relative) AS group_id FROM reached GROUP BY patient_id)
SELECT patient_id, group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size,
       (sum(sum(amount_charged)) OVER (PARTITION BY group_id))::DECIMAL(28, 2) AS group_billed
FROM members LEFT JOIN billing USING (patient_id)
GROUP BY patient_id, group_id
