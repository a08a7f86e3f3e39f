SELECT appointment_id,
       if(scheduled_at IS NULL, NULL,
           least(scheduled_at::DATE, greatest(scheduled_at::DATE - 3, booked_on)))
           AS remind_on
FROM appointments
