SELECT count(*) AS orphaned_query_count
FROM executed
ANTI JOIN (FROM metered WHERE on_warehouse AND is_recent) USING (warehouse_id, hour_start)
WHERE is_recent AND warehouse_id IS NOT NULL
