WITH used AS (FROM charged WHERE is_recent),
lines(data_set, usd) AS (
    SELECT 'cost_overview', sum(usd) FROM used GROUP BY usage_date, sku_name
    UNION ALL
    SELECT 'cost_by_tenant', sum(usd) FROM used GROUP BY usage_date, tag
    UNION ALL
    SELECT 'workspace_segmentation', sum(usd) FROM used
    GROUP BY workspace_id, billing_origin_product
    UNION ALL
    SELECT 'warehouse_monitoring', sum(usd) FROM used WHERE on_warehouse GROUP BY warehouse_id
    UNION ALL
    SELECT 'cost_per_query', sum(used.usd)::DOUBLE * fraction
    FROM costed JOIN used USING (warehouse_id, hour_start)
    WHERE on_warehouse AND costed.is_recent
    GROUP BY statement_id, fraction
)
SELECT data_set, count(usd) AS row_count, ifnull(sum(usd), 0) AS cost_usd
FROM (
    SELECT unnest([
        'cost_overview', 'cost_by_tenant', 'workspace_segmentation', 'warehouse_monitoring',
        'cost_per_query'
    ]) AS data_set
)
LEFT JOIN lines USING (data_set)
GROUP BY data_set
