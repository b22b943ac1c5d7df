SELECT statement_id, warehouse_id, hour_start AS query_start_hour, compute_ms
FROM executed ANTI JOIN billed USING (warehouse_id, hour_start)
WHERE warehouse_id IS NOT NULL
