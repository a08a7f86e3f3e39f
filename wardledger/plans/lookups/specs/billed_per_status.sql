SELECT payment_status, num_bills, total_billed AS billed
FROM {{payment_mix}}
WHERE breakdown = 'status'
