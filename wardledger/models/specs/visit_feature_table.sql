WITH bookings AS (
    SELECT appointment_id, patient_id, least(booked_on, scheduled_at::DATE) AS cutoff_date
    FROM appointments
),
asked AS (
    SELECT DISTINCT patient_id, cutoff_date
    FROM bookings
    WHERE patient_id IS NOT NULL AND cutoff_date IS NOT NULL
),
visits AS (
    SELECT asked.*,
           count(*) FILTER (visit_status = 'completed' AND cutoff_date - scheduled_at::DATE <= 365)
               AS visits_365d,
           count(*) FILTER (visit_status = 'no_show' AND cutoff_date - scheduled_at::DATE <= 365)
               AS no_shows_365d,
           min(cutoff_date - scheduled_at::DATE) FILTER (visit_status = 'completed')::INT
               AS days_since_visit
    FROM asked
    LEFT JOIN appointments a ON a.patient_id = asked.patient_id AND scheduled_at::DATE < cutoff_date
    GROUP BY ALL
),
bills AS (
    SELECT asked.*,
           count(bill_id) AS bills_365d,
           coalesce(sum(amount_charged), 0)::DECIMAL(28, 2) AS billed_365d
    FROM asked
    LEFT JOIN billing b ON b.patient_id = asked.patient_id
        AND bill_date BETWEEN cutoff_date - 365 AND cutoff_date - 1
    GROUP BY ALL
)
SELECT bookings.*, visits_365d, no_shows_365d, bills_365d, billed_365d, days_since_visit
FROM bookings
LEFT JOIN visits USING (patient_id, cutoff_date)
LEFT JOIN bills USING (patient_id, cutoff_date)
