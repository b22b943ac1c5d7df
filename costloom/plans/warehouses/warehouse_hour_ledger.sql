SELECT warehouse_id, hour_start,
    sum(hour_usd) AS cost_usd,
    sum(hour_units) AS dbus,
    count(statement_id) AS statements,
    count(*) FILTER (is_finished) AS finished,
    ifnull(sum(compute_ms), 0)::BIGINT AS compute_ms,
    if(cost_usd IS NULL, 'UNBILLED', if(finished > 0, 'ACTIVE', 'IDLE')) AS state
FROM (FROM billed UNION ALL BY NAME FROM executed)
WHERE warehouse_id IS NOT NULL
GROUP BY warehouse_id, hour_start
