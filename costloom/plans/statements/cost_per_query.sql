SELECT statement_id, workspace_id, warehouse_id,
    hour_start AS query_start_hour,
    start_time, end_time, executed_by, execution_status, client_application, from_result_cache,
    query_source_type, query_source_id, tenant_key,
    if(tag IS NULL, 'FALLBACK_IDENTITY', 'QUERY_TAG') AS tenant_resolution_method,
    compute_ms, execution_duration_ms, total_duration_ms, total_task_duration_ms,
    ifnull(waiting_at_capacity_duration_ms, 0) AS queue_ms,
    read_rows, produced_rows, read_bytes, written_bytes, spilled_local_bytes,
    hour_usd AS hour_cost_usd,
    hour_units AS hour_dbus,
    hour_ms AS total_compute_ms_in_hour,
    usd AS query_attributed_dollars_estimation,
    units AS query_attributed_dbus_estimation
FROM costed
