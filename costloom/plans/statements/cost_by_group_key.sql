SELECT group_key, group_key_value, time_agg_key, sum(usd) AS cost_usd
FROM (
    SELECT usd,
        strftime(start_time, '%Y-%m-%d') AS time_agg_key,
        unnest([
            'Warehouse Name', 'User', 'Tenant', 'Source Type', 'Object Id', 'Client', 'Workspace Id'
        ]) AS group_key,
        unnest([
            warehouse_name_display, executed_by, tenant_key, query_source_type, query_source_id,
            client_application, workspace_id
        ]) AS group_key_value
    FROM costed JOIN newest_states USING (workspace_id, warehouse_id)
)
GROUP BY ALL
