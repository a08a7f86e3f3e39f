SELECT doctor_id, department_id,
       count(DISTINCT appointment_id) AS num_appointments,
       count(DISTINCT appointment_id) FILTER (visit_status = 'completed') AS num_completed,
       count(DISTINCT appointment_id) FILTER (visit_status = 'no_show') AS num_no_shows,
       count(DISTINCT appointments.patient_id) FILTER (visit_status = 'completed') AS patients_seen,
       coalesce(sum(amount_charged), 0)::DECIMAL(28, 2) AS total_billed,
       (rank() OVER (PARTITION BY department_id ORDER BY total_billed DESC))::INT AS billed_rank
FROM doctors
LEFT JOIN appointments USING (doctor_id)
LEFT JOIN billing USING (appointment_id)
GROUP BY doctor_id, department_id
