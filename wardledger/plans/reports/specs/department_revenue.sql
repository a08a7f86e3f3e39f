SELECT departments.department_id, department_name,
       count(bill_id) AS num_bills,
       count(*) FILTER (payment_status = 'denied') AS num_denied,
       sum(amount_charged)::DECIMAL(28, 2) AS total_billed,
       sum(amount_charged::DECIMAL(30, 2) - patient_paid - insurance_paid)::DECIMAL(30, 2)
           AS outstanding_balance
FROM billing
LEFT JOIN appointments USING (appointment_id)
LEFT JOIN doctors USING (doctor_id)
FULL JOIN departments ON departments.department_id = doctors.department_id
GROUP BY ALL
