WITH pointers(link, id, is_known) AS (
    SELECT 'billing.patient_id', patient_id, patient_id IN (SELECT patient_id FROM patients)
    FROM billing
    UNION ALL
    SELECT 'billing.appointment_id', appointment_id,
           appointment_id IN (SELECT appointment_id FROM appointments)
    FROM billing
    UNION ALL
    SELECT 'appointments.patient_id', patient_id, patient_id IN (SELECT patient_id FROM patients)
    FROM appointments
    UNION ALL
    SELECT 'appointments.doctor_id', doctor_id, doctor_id IN (SELECT doctor_id FROM doctors)
    FROM appointments
    UNION ALL
    SELECT 'doctors.department_id', department_id,
           department_id IN (SELECT department_id FROM departments)
    FROM doctors
)
SELECT links.link,
       count(pointers.link) AS num_rows,
       count(pointers.link) - count(id) AS num_null,
       count(id) FILTER (NOT is_known) AS num_unknown,
       count(DISTINCT id) FILTER (NOT is_known) AS distinct_unknown
FROM unnest([
    'billing.patient_id', 'billing.appointment_id', 'appointments.patient_id',
    'appointments.doctor_id', 'doctors.department_id'
]) AS links(link)
LEFT JOIN pointers ON pointers.link = links.link
GROUP BY links.link
