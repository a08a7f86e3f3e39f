SELECT account.* EXCLUDE (source_schema, extracted_date),
       count(appointment_id) AS num_appointments,
       count(*) FILTER (visit_status = 'completed') AS num_completed,
       count(*) FILTER (visit_status = 'no_show') AS num_no_shows,
       count(DISTINCT doctor_id) AS num_doctors,
       max(scheduled_at::DATE) FILTER (visit_status = 'completed') AS last_visit_date,
       source_schema, extracted_date
FROM {{patient_billing_extract}} AS account
LEFT JOIN appointments ON appointments.patient_id = account.patient_id
GROUP BY ALL
