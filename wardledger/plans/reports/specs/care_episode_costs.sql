WITH RECURSIVE members(episode_id, first_patient_id, appointment_id, depth) AS (
    SELECT appointment_id, patient_id, appointment_id, 0
    FROM appointments AS visit
    WHERE NOT EXISTS (
        SELECT 1 FROM appointments WHERE appointment_id = visit.follows_appointment_id
    )
    UNION ALL
    SELECT episode_id, first_patient_id, appointments.appointment_id, depth + 1
    FROM members JOIN appointments ON follows_appointment_id = members.appointment_id
)
SELECT episode_id, first_patient_id AS patient_id,
       count(DISTINCT appointment_id) AS num_appointments,
       max(depth) AS max_depth,
       count(bill_id) AS num_bills,
       sum(amount_charged)::DECIMAL(28, 2) AS total_billed
FROM members LEFT JOIN billing USING (appointment_id)
GROUP BY episode_id, first_patient_id
