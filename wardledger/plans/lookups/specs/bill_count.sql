SELECT count(*) AS num_bills FROM billing
