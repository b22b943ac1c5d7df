WITH idle AS (
    FROM billed ANTI JOIN (FROM executed WHERE is_finished) USING (warehouse_id, hour_start)
),
starts AS (
    SELECT warehouse_id, hour_start FROM idle
    EXCEPT
    SELECT warehouse_id, hour_start + INTERVAL 1 HOUR FROM idle
)
SELECT idle.warehouse_id,
    starts.hour_start AS first_hour,
    max(idle.hour_start) AS last_hour,
    count(*) AS idle_hours,
    sum(hour_usd) AS idle_usd
FROM idle
ASOF JOIN starts ON idle.warehouse_id = starts.warehouse_id AND idle.hour_start >= starts.hour_start
GROUP BY ALL
