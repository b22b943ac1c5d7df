SELECT month AS time_key,
    coalesce(tag, tenant_id, executed_by) AS tenant_key,
    warehouse_id,
    if(tag IS NULL, if(tenant_id IS NULL, 'FALLBACK_IDENTITY', 'MAPPING'), 'QUERY_TAG')
        AS resolution_method,
    sum(usd) AS cost_usd,
    count(*) AS total_queries,
    sum(compute_ms)::BIGINT AS total_compute_ms
FROM shared LEFT JOIN todays_tenants ON principal_name = executed_by
GROUP BY ALL
