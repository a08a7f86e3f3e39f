WITH tidied AS (
    SELECT * REPLACE (
        if(appointment_id IN (SELECT appointment_id FROM appointments), appointment_id, NULL)
            AS appointment_id,
        nullif(amount_charged, 99999.99) AS amount_charged,
        nullif(bill_date, DATE '1900-01-01') AS bill_date,
        nullif(translate(trim(payment_status, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '') AS payment_status,
        nullif(translate(trim(payment_method, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'), '') AS payment_method
    )
    FROM billing
),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM patients p WHERE p.patient_id = tidied.patient_id) THEN 'no_patient'
        WHEN amount_charged IS NULL THEN 'no_charge'
        WHEN amount_charged < 0 OR insurance_paid < 0 OR patient_paid < 0 THEN 'negative_amount'
        WHEN coalesce(insurance_paid, 0)::DECIMAL(30, 2) + coalesce(patient_paid, 0)
            > amount_charged THEN 'overpaid'
    END AS fault
    FROM tidied
)
SELECT * EXCLUDE (fault),
       coalesce(fault, CASE WHEN bill_date IS NOT NULL AND bill_id > min(bill_id) OVER (
           PARTITION BY fault, patient_id, amount_charged, bill_date, appointment_id
       ) THEN 'duplicate' END) AS reject_reason
FROM judged
