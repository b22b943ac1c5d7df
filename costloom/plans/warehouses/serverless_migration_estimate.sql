WITH totals AS (
    SELECT warehouse_id, cost_usd, dbus,
        ifnull(contains(warehouse_type, 'SERVERLESS'), false) AS is_serverless
    FROM (SELECT warehouse_id, sum(usd) AS cost_usd FROM charged WHERE on_warehouse GROUP BY 1)
    JOIN (
        SELECT warehouse_id, sum(usage_quantity) AS dbus FROM metered WHERE on_warehouse GROUP BY 1
    ) USING (warehouse_id)
    LEFT JOIN newest_states_by_id USING (warehouse_id)
),
spans AS (
    SELECT warehouse_id, unnest(['up', 'either']) AS layer,
        epoch_us(usage_start_time) AS began, epoch_us(usage_end_time) AS ended
    FROM metered WHERE on_warehouse
    UNION ALL
    SELECT warehouse_id, unnest(['running', 'either']), epoch_us(start_time), epoch_us(end_time)
    FROM executed
),
-- The microseconds that each span covers beyond those that began before it.
gains AS (
    SELECT warehouse_id, layer,
        greatest(0, ended - greatest(began, max(ended) OVER (
            PARTITION BY warehouse_id, layer ORDER BY began
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))) AS gain
    FROM spans WHERE ended > began
)
SELECT warehouse_id, cost_usd, dbus,
    ifnull(sum(gain) FILTER (layer = 'up'), 0) / 3600000000 AS up_hours,
    ifnull(sum(if(layer = 'either', -gain, gain)), 0) / 3600000000 AS busy_hours,
    dbus * rate * busy_hours / nullif(up_hours, 0) AS serverless_usd,
    cost_usd - serverless_usd AS saving_usd
FROM totals
CROSS JOIN (SELECT sum(cost_usd) / nullif(sum(dbus), 0) AS rate FROM totals WHERE is_serverless)
LEFT JOIN gains USING (warehouse_id)
WHERE NOT is_serverless
GROUP BY warehouse_id, cost_usd, dbus, rate
