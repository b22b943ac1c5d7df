SELECT statement_id, workspace_id, warehouse_id, tenant_key,
    usd AS query_attributed_dollars_estimation,
    0.85 * usd AS query_attributed_dollars_with_discount,
    cost_rank,
    warehouse_name_display,
    wh_status AS is_warehouse_deleted,
    strftime(start_time, '%Y-%m-%d') AS time_agg_key,
    0.85 * min(usd) OVER () AS fully_loaded_min_usd,
    0.85 * max(usd) OVER () AS fully_loaded_max_usd
FROM (SELECT *, row_number() OVER (ORDER BY usd DESC, statement_id) AS cost_rank FROM costed)
JOIN newest_states USING (workspace_id, warehouse_id)
WHERE cost_rank <= 25
