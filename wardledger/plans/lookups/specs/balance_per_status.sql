SELECT payment_status, outstanding_balance FROM {{payment_mix}} WHERE breakdown = 'status'
