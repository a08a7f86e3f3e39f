SELECT appointment_id, patient_id, doctor_id, visit_type, scheduled_at::DATE AS visit_date,
       (DATE '2025-06-30' - visit_date)::INT AS days_waiting
FROM appointments ANTI JOIN billing USING (appointment_id)
WHERE visit_status = 'completed'
