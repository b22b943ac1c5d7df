WITH described AS (
    SELECT warehouse_id, units, usd, hours,
        ifnull(warehouse_name, warehouse_id) AS name,
        ifnull(warehouse_type, 'Unknown') AS kind,
        ifnull(warehouse_size, 'Unknown') AS size,
        -- Machines in a warehouse of each size.
        ifnull(MAP {
            '2X-Small': 2, 'X-Small': 3, 'Small': 5, 'Medium': 9, 'Large': 17, 'X-Large': 35,
            '2X-Large': 67, '3X-Large': 131, '4X-Large': 259
        }[size], 3) AS nodes,
        if(contains(kind, 'SERVERLESS'), 0, nodes * 0.50) AS rate,
        (
            SELECT count(DISTINCT hour_start) FROM executed
            WHERE is_finished AND executed.warehouse_id = totals.warehouse_id
        ) AS busy_hours
    FROM (
        SELECT warehouse_id, sum(hour_units) AS units, sum(hour_usd) AS usd, count(*) AS hours
        FROM billed GROUP BY ALL
    ) AS totals
    LEFT JOIN newest_states_by_id USING (warehouse_id)
)
SELECT warehouse_id,
    name AS warehouse_name,
    kind AS warehouse_type,
    size AS warehouse_size,
    nodes AS node_count,
    units AS total_dbus,
    usd::DECIMAL(38, 2) AS dbu_cost_usd,
    hours AS billed_hours,
    busy_hours AS active_query_hours,
    hours - least(hours, busy_hours) AS estimated_idle_hours,
    (rate * hours)::DECIMAL(38, 2) AS estimated_vm_cost_usd,
    (rate * estimated_idle_hours)::DECIMAL(38, 2) AS estimated_idle_vm_cost_usd,
    (usd + rate * hours)::DECIMAL(38, 2) AS total_estimated_cost_usd,
    if(rate = 0, 'Serverless (no idle VM cost)', 'Classic/Pro (idle VM cost accrues)')
        AS cost_model_label
FROM described
