-- Patients who were billed more than the mean of the billed patients with their insurance type.
WITH per_patient AS (
    SELECT patient_id, sum(amount_charged) AS total_billed
    FROM billing
    WHERE amount_charged IS NOT NULL
    GROUP BY patient_id
),
accounts AS (
    SELECT patient_id, insurance_type, total_billed
    FROM patients JOIN per_patient USING (patient_id)
),
peers AS (
    SELECT insurance_type AS peer_type, sum(total_billed) AS peer_total, count(*) AS peer_count
    FROM accounts
    GROUP BY insurance_type
),
-- A window or a plain join on the type could send all of its patients through one task.
salted_peers AS (SELECT *, explode(sequence(0, 255)) AS salt FROM peers)
SELECT patient_id, insurance_type, total_billed, double(peer_total) / peer_count AS peer_mean
FROM accounts
JOIN salted_peers ON insurance_type <=> peer_type AND salt = pmod(xxhash64(patient_id), 256)
-- Multiplying keeps the comparison exact where dividing would not.
WHERE total_billed * peer_count > peer_total;
