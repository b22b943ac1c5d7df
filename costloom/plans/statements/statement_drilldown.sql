SELECT statement_id, start_time, tenant_key, warehouse_name_display,
    if(hour_ms > 0, hour_usd::DOUBLE * compute_ms / hour_ms, 0) AS cost_usd
FROM (
    SELECT *, sum(compute_ms) OVER (PARTITION BY warehouse_id, hour_start) AS hour_ms
    FROM executed WHERE is_recent
)
JOIN (
    SELECT warehouse_id, hour_start, sum(usd) AS hour_usd
    FROM charged WHERE on_warehouse AND is_recent GROUP BY ALL
) USING (warehouse_id, hour_start)
JOIN newest_states USING (workspace_id, warehouse_id)
WHERE workspace_id = '7300415829106644'
    AND tenant_key = 'quorvane'
    AND warehouse_name_display = 'Shared Portal (id:5d0c7a41e9b3f268)'
