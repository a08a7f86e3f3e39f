WITH counts AS (
    UNPIVOT (SELECT 'patients' AS table_name, count(*) AS num_rows, count(COLUMNS(*)) FROM patients)
    ON COLUMNS(* EXCLUDE (table_name, num_rows)) INTO NAME column_name VALUE filled
    UNION ALL
    UNPIVOT (SELECT 'billing' AS table_name, count(*) AS num_rows, count(COLUMNS(*)) FROM billing)
    ON COLUMNS(* EXCLUDE (table_name, num_rows)) INTO NAME column_name VALUE filled
    UNION ALL
    UNPIVOT (
        SELECT 'appointments' AS table_name, count(*) AS num_rows, count(COLUMNS(*))
        FROM appointments
    )
    ON COLUMNS(* EXCLUDE (table_name, num_rows)) INTO NAME column_name VALUE filled
),
profiled AS (
    SELECT table_name, column_name, ordinal_position::INT AS column_position, num_rows,
           (count(*) OVER (PARTITION BY table_name))::INT AS num_cols,
           num_rows - filled AS null_count
    FROM counts JOIN information_schema.columns USING (table_name, column_name)
)
SELECT *, (round_even(1000 * null_count / num_rows, 0)::BIGINT * 0.1)::DECIMAL(20, 1) AS null_pct
FROM profiled
WHERE null_count > 0
