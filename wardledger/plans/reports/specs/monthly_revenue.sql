WITH months AS (
    SELECT date_trunc('month', bill_date)::DATE AS bill_month,
           count(*) AS num_bills,
           coalesce(sum(amount_charged), 0)::DECIMAL(28, 2) AS total_billed,
           coalesce(sum(patient_paid), 0)::DECIMAL(28, 2) AS paid_by_patient,
           coalesce(sum(insurance_paid), 0)::DECIMAL(28, 2) AS paid_by_insurance
    FROM billing
    WHERE bill_date IS NOT NULL
    GROUP BY bill_month
)
SELECT months.*,
       (months.total_billed - earlier.total_billed)::DECIMAL(30, 2) AS billed_change,
       (sum(months.total_billed) OVER same_year)::DECIMAL(30, 2) AS billed_ytd
FROM months LEFT JOIN months AS earlier ON earlier.bill_month + INTERVAL 1 MONTH = months.bill_month
WINDOW same_year AS (PARTITION BY year(months.bill_month) ORDER BY months.bill_month)
