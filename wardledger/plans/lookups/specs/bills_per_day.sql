SELECT bill_date, count(*) AS num_bills FROM billing GROUP BY bill_date
