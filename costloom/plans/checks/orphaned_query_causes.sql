WITH billed AS (
    SELECT DISTINCT warehouse_id, hour_start FROM metered WHERE on_warehouse AND is_recent
)
SELECT query_date AS time_key,
    CASE
        WHEN warehouse_id NOT IN (SELECT warehouse_id FROM billed) THEN 'NEVER_BILLED'
        WHEN is_next_billed THEN 'BILLED_NEXT_HOUR'
        ELSE 'UNBILLED_HOUR'
    END AS cause,
    count(*) AS statements,
    sum(compute_ms)::BIGINT AS compute_ms,
    count(DISTINCT warehouse_id) AS warehouses
FROM executed
ANTI JOIN billed USING (warehouse_id, hour_start)
LEFT JOIN (
    SELECT warehouse_id, hour_start - INTERVAL 1 HOUR AS hour_start, true AS is_next_billed
    FROM billed
) USING (warehouse_id, hour_start)
WHERE is_recent AND warehouse_id IS NOT NULL
GROUP BY time_key, cause
