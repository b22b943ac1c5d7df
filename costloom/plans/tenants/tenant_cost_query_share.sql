SELECT query_date AS time_key, tenant_key, warehouse_id,
    ifnull(warehouse_name, warehouse_id) AS warehouse_name,
    if(tag IS NULL, 'FALLBACK_IDENTITY', 'QUERY_TAG') AS resolution_method,
    sum(usd) AS cost_usd,
    sum(units) AS dbus,
    count(*) AS total_queries,
    sum(compute_ms)::BIGINT AS total_compute_ms,
    round(avg(usd), 6) AS avg_cost_per_query,
    'QUERY_SHARE' AS allocation_method
FROM shared LEFT JOIN newest_states_by_id USING (warehouse_id)
GROUP BY ALL
