SELECT usage_date AS time_key, warehouse_id,
    ifnull(warehouse_name, warehouse_id) AS warehouse_name,
    ifnull(COLUMNS(['warehouse_type', 'warehouse_size', 'wh_status']), 'Unknown'),
    workspace_id, sku_name,
    sum(usd) AS cost_usd,
    sum(usage_quantity) AS dbus
FROM charged LEFT JOIN newest_states USING (workspace_id, warehouse_id)
WHERE on_warehouse
GROUP BY ALL
