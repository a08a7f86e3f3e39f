-- Every patient of a schema with the totals of their bills in that same schema.
WITH per_patient AS (
    SELECT
        patient_id,
        count(*) AS num_bills,
        sum(amount_charged) AS lifetime_billed,
        sum(amount_charged - patient_paid - insurance_paid) AS outstanding_balance
    FROM {industry}.billing
    GROUP BY patient_id
)
SELECT '{industry}' AS source_schema, patient_id, num_bills, lifetime_billed, outstanding_balance
FROM {industry}.patients LEFT JOIN per_patient USING (patient_id);
