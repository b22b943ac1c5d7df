WITH runs AS (
    SELECT warehouse_id, start_time, compute_ms,
        if(end_time > start_time, end_time, start_time) AS finish
    FROM executed
    WHERE warehouse_id IS NOT NULL
),
openings AS (
    SELECT DISTINCT warehouse_id, start_time AS session_start
    FROM runs
    QUALIFY ifnull(start_time - INTERVAL 10 MINUTES > max(finish) OVER (
        PARTITION BY warehouse_id ORDER BY start_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP
    ), true)
)
SELECT runs.warehouse_id, session_start,
    max(finish) AS session_end,
    count(*) AS statements,
    sum(compute_ms)::BIGINT AS compute_ms
FROM runs
ASOF JOIN openings ON runs.warehouse_id = openings.warehouse_id AND start_time >= session_start
GROUP BY ALL
