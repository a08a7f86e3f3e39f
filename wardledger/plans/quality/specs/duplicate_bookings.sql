SELECT appointment_id, min(appointment_id) OVER copies AS original_appointment_id,
       patient_id, doctor_id, scheduled_at, count(*) OVER copies AS group_size
FROM appointments
WHERE patient_id IS NOT NULL AND scheduled_at IS NOT NULL
WINDOW copies AS (PARTITION BY patient_id, doctor_id, scheduled_at)
QUALIFY appointment_id > original_appointment_id
