SELECT patient_id,
       CASE WHEN contains(email, '@') THEN concat_ws(' ', first_name, last_name) || ' <'
           || translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
               'abcdefghijklmnopqrstuvwxyz')
           || '>' END AS recipient
FROM patients
