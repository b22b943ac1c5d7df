SELECT warehouse_id,
    ifnull(sum(hour_usd), 0) AS cost_usd,
    count(statement_id) AS statements,
    count(*) FILTER (execution_status = 'FAILED') AS failed,
    count(*) FILTER (from_result_cache) AS cache_hits,
    ifnull(sum(waiting_at_capacity_duration_ms), 0)::BIGINT AS queue_ms,
    ifnull(sum(spilled_local_bytes), 0)::BIGINT AS spilled_bytes,
    quantile_cont(total_duration_ms, 0.5) AS p50_ms,
    quantile_cont(total_duration_ms, 0.95) AS p95_ms
FROM (FROM billed UNION ALL BY NAME FROM executed)
WHERE warehouse_id IS NOT NULL
GROUP BY warehouse_id
