SELECT statement_id, warehouse_id, executed_by,
    coalesce(tag, tenant_id, executed_by) AS tenant_key,
    if(tag IS NULL, if(tenant_id IS NULL, 'FALLBACK_IDENTITY', 'MAPPING'), 'QUERY_TAG')
        AS tenant_resolution_method,
    usd AS query_attributed_dollars_estimation
FROM costed LEFT JOIN todays_tenants ON principal_name = executed_by
