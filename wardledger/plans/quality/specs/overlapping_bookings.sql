WITH slots AS (
    SELECT appointment_id, doctor_id, scheduled_at,
           scheduled_at + to_minutes(duration_minutes) AS ends_at
    FROM appointments
    WHERE duration_minutes > 0 AND duration_minutes <> 999
      AND visit_status IS DISTINCT FROM 'cancelled'
)
SELECT slot.appointment_id, slot.doctor_id, slot.scheduled_at,
       earlier.appointment_id AS earlier_appointment_id,
       ((epoch_us(least(slot.ends_at, earlier.ends_at)) - epoch_us(slot.scheduled_at)) // 60000000)
           ::INT
           AS overlap_minutes
FROM slots AS slot
JOIN slots AS earlier
    ON earlier.doctor_id = slot.doctor_id
   AND (earlier.scheduled_at, earlier.appointment_id) < (slot.scheduled_at, slot.appointment_id)
   AND earlier.ends_at > slot.scheduled_at
QUALIFY row_number() OVER (
    PARTITION BY slot.appointment_id ORDER BY earlier.ends_at DESC, earlier.appointment_id DESC
) = 1
