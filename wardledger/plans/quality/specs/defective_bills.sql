SELECT bill_id, patient_id, amount_charged,
       amount_charged IS NULL AS missing_charge,
       (amount_charged < 0) IS TRUE AS negative_charge,
       (amount_charged = 99999.99) IS TRUE AS placeholder_charge,
       insurance_paid IS NULL OR patient_paid IS NULL AS missing_payment,
       (payment_status = 'paid' AND insurance_paid::DECIMAL(30, 2) + patient_paid <> amount_charged)
           IS TRUE AS paid_mismatch
FROM billing
WHERE missing_charge OR negative_charge OR placeholder_charge OR missing_payment OR paid_mismatch
