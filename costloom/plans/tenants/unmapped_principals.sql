SELECT executed_by,
    count(*) AS statements,
    ifnull(sum(usd), 0) AS cost_usd,
    count(DISTINCT warehouse_id) AS warehouses,
    min(start_time) AS first_seen,
    max(start_time) AS last_seen,
    executed_by IN (SELECT principal_name FROM tenant_key_mapping) AS was_mapped
FROM executed
LEFT JOIN (SELECT statement_id, usd FROM shared) USING (statement_id)
ANTI JOIN unended_mappings ON principal_name = executed_by
WHERE is_finished AND warehouse_id IS NOT NULL AND tag IS NULL AND executed_by IS NOT NULL
GROUP BY executed_by
