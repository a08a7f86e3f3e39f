-- How many patients have each number of bills, and what they were billed.

-- First every patient's count and total; patients without bills have 0 of both.
CREATE OR REPLACE TEMPORARY VIEW bills_per_patient AS
SELECT patient_id, coalesce(bills, 0) AS num_bills, coalesce(billed, 0) AS billed
FROM {industry}.patients
LEFT JOIN (
    SELECT patient_id, count(*) AS bills, sum(amount_charged) AS billed
    FROM {industry}.billing
    GROUP BY patient_id
) USING (patient_id);

/* Then the distribution; this is the job's result. */
SELECT num_bills, count(*) AS num_patients, CAST(sum(billed) AS DECIMAL(28, 2)) AS total_billed
FROM bills_per_patient
GROUP BY num_bills;
