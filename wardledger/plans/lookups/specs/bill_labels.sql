SELECT printf('BILL-%06d', bill_id) AS bill_no, 'APT-' || appointment_id AS appointment_no
FROM billing
