SELECT count(nullif(COLUMNS(* EXCLUDE (bill_id, patient_id, amount_charged)), false))
FROM {{defective_bills}}
