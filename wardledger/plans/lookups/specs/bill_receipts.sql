SELECT bill_id AS document_no, amount_charged AS debit,
       (insurance_paid::DECIMAL(30, 2) + patient_paid)::DECIMAL(19, 2) AS credit
FROM billing
