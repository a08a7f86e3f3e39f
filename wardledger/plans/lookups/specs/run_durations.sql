SELECT run_id, sum(duration_ms::DECIMAL(18, 1))::DECIMAL(28, 1) AS total_ms
FROM (SELECT DISTINCT * FROM query_history)
GROUP BY run_id
