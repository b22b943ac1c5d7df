SELECT month, charged.warehouse_id,
    ifnull(COLUMNS(['warehouse_type', 'warehouse_size']), 'Unknown'),
    sum(usd) AS cost_usd,
    sum(usage_quantity) AS dbus,
    count(DISTINCT hour_start) AS billed_hours
FROM charged
ASOF LEFT JOIN warehouses
    ON charged.workspace_id = warehouses.workspace_id
    AND charged.warehouse_id = warehouses.warehouse_id
    AND charged.usage_end_time >= warehouses.change_time
WHERE on_warehouse
GROUP BY ALL
