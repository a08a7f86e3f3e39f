SELECT bill_id, lost.patient_id, bill_date, visit.appointment_id AS matched_appointment_id,
       (bill_date - scheduled_at::DATE)::INT AS days_after_visit
FROM (SELECT * FROM billing ANTI JOIN appointments USING (appointment_id)) AS lost
LEFT JOIN appointments AS visit
    ON visit.patient_id = lost.patient_id
   AND visit_status = 'completed'
   AND scheduled_at::DATE <= bill_date
QUALIFY row_number() OVER (
    PARTITION BY bill_id ORDER BY scheduled_at DESC, visit.appointment_id DESC
) = 1
