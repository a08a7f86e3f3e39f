SELECT sql_preview,
       count(*) AS num_queries,
       count(DISTINCT run_id) AS num_runs,
       count(*) FILTER (status <> 'success') AS num_errors,
       sum(num_rows)::BIGINT AS total_rows,
       sum(duration_ms) AS total_ms,
       (list(duration_ms ORDER BY duration_ms) FILTER (status = 'success'))
           [(95 * (num_queries - num_errors) + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM query_history)
GROUP BY sql_preview
