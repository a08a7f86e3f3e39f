SELECT run_id, started_at, round_even(duration_ms, 0)::BIGINT AS whole_ms FROM query_history
