SELECT bill_id, min(bill_id) OVER copies AS original_bill_id, patient_id, amount_charged,
       count(*) OVER copies AS group_size
FROM billing
WHERE patient_id IS NOT NULL AND amount_charged IS NOT NULL AND bill_date IS NOT NULL
WINDOW copies AS (PARTITION BY patient_id, amount_charged, bill_date, appointment_id)
QUALIFY bill_id > original_bill_id
