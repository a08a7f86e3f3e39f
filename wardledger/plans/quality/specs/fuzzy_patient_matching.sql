WITH names AS (
    SELECT patient_id, date_of_birth,
           translate(trim(first_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')
               AS given,
           translate(trim(last_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')
               AS family
    FROM patients
    WHERE date_of_birth <> DATE '1900-01-01' AND given <> '' AND family <> ''
),
-- DuckDB counts edits in bytes, so each pair's letters are first mapped to one byte each.
pairs AS (
    SELECT a.patient_id AS patient_id_a, b.patient_id AS patient_id_b, date_of_birth,
           a.family AS one, b.family AS other,
           array_to_string(list_distinct(string_split(a.family || b.family, '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) AS codes(code)) AS bytes
    FROM names a JOIN names b USING (date_of_birth, given)
    WHERE a.patient_id < b.patient_id
)
SELECT patient_id_a, patient_id_b, date_of_birth,
       levenshtein(translate(one, letters, bytes), translate(other, letters, bytes))::INT AS edits
FROM pairs
WHERE edits <= 2
