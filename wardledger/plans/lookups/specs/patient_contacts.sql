SELECT last_name, first_name, email, phone FROM patients
