SELECT bill_id, appointment_id, doctor_id, scheduled_at::DATE AS visit_date,
       (bill_date - visit_date)::INT AS lag_days, amount_charged
FROM billing JOIN appointments USING (appointment_id)
WHERE lag_days BETWEEN 0 AND 30
