SELECT bill_id, appointment_id, billing.patient_id, appointments.patient_id AS visit_patient_id,
       amount_charged
FROM billing JOIN appointments USING (appointment_id)
WHERE billing.patient_id <> appointments.patient_id
