SELECT statement_id, warehouse_id, hour_start AS query_start_hour, tenant_key, usd AS cost_usd
FROM costed
