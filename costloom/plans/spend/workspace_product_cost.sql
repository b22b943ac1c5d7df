SELECT workspace_id,
    ifnull(any_value(workspace_name), workspace_id) AS workspace_name,
    billing_origin_product,
    sum(usd) AS cost_usd,
    sum(if(usage_unit = 'DBU', usage_quantity, 0)) AS dbus,
    sum(sum(usd)) OVER (PARTITION BY workspace_id) AS workspace_total_usd
FROM charged LEFT JOIN workspaces USING (workspace_id)
GROUP BY workspace_id, billing_origin_product
