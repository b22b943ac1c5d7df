WITH used AS (FROM metered WHERE is_recent),
ran AS (FROM executed WHERE is_recent AND warehouse_id IS NOT NULL),
labelled AS (
    SELECT 2 AS check_no,
        if(tag IS NULL, if(principal IS NULL, 'UNATTRIBUTABLE', 'IDENTITY_FALLBACK'), 'TAG')
            AS label
    FROM used
    UNION ALL
    SELECT 4, if(tag IS NULL, 'FALLBACK_IDENTITY', 'QUERY_TAG') FROM ran WHERE is_finished
)
SELECT check_no, label,
    ((20000 * count(*) // sum(count(*)) OVER (PARTITION BY check_no) + 1) // 2)::DECIMAL(35, 0)
        * 0.01 AS value
FROM labelled
GROUP BY check_no, label
UNION ALL
SELECT 1, 'billing_total_sql_warehouses',
    sum(usage_quantity::DECIMAL(24, 6) * amount)::DECIMAL(38, 2)
FROM used JOIN rates USING (sku_name, usage_unit)
WHERE on_warehouse AND price_end_time IS NULL
UNION ALL
SELECT 3, 'orphaned_query_count', count(*)
FROM ran ANTI JOIN (FROM used WHERE on_warehouse) USING (warehouse_id, hour_start)
