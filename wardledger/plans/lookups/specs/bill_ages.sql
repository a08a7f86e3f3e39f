SELECT bill_id, (DATE '2025-06-30' - bill_date)::INT AS age_days FROM billing
