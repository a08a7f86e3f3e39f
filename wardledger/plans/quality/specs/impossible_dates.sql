SELECT 'born_after_registration' AS rule, patient_id AS record_id,
       (date_of_birth - registered_at)::INT AS days_off
FROM patients
WHERE date_of_birth > registered_at
UNION ALL
SELECT 'billed_before_registration', bill_id, (registered_at - bill_date)::INT
FROM billing JOIN patients USING (patient_id)
WHERE bill_date < registered_at
UNION ALL
SELECT 'billed_before_visit', bill_id, (scheduled_at::DATE - bill_date)::INT
FROM billing JOIN appointments USING (appointment_id)
WHERE bill_date < scheduled_at::DATE
UNION ALL
SELECT 'billed_in_future', bill_id, (bill_date - DATE '2025-06-30')::INT
FROM billing
WHERE bill_date > DATE '2025-06-30'
