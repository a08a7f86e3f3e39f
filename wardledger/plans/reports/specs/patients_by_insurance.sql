SELECT first_name, insurance_type FROM patients WHERE insurance_type IN ('Private', 'Corporate')
