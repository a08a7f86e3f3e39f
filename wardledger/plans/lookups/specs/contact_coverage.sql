SELECT city, count(*) AS num_patients, count(email) AS with_email, count(phone) AS with_phone
FROM patients
GROUP BY city
