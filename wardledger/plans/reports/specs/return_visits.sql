WITH visits AS (
    SELECT patient_id, scheduled_at::DATE AS visit_date, visit_type
    FROM appointments
    WHERE visit_status = 'completed' AND patient_id IS NOT NULL AND scheduled_at IS NOT NULL
),
judged AS (
    SELECT *, EXISTS (
        SELECT 1 FROM visits AS later
        WHERE later.patient_id = visits.patient_id
          AND later.visit_date BETWEEN visits.visit_date + 1 AND visits.visit_date + 30
    ) AS came_back
    FROM visits
)
SELECT date_trunc('month', visit_date)::DATE AS visit_month, visit_type,
       count(*) AS num_visits,
       count(*) FILTER (came_back) AS num_returned,
       num_returned / num_visits AS return_rate
FROM judged
GROUP BY visit_month, visit_type
