WITH runs AS (
    SELECT warehouse_id,
        epoch_us(start_time) AS began,
        epoch_us(if(end_time > start_time, end_time, start_time)) AS ended
    FROM executed
),
-- How many microseconds the warehouse would have been stopped for before each statement.
stops AS (
    SELECT *,
        greatest(0, began - timeout_minutes * 60000000::BIGINT - max(ended) OVER (
            PARTITION BY warehouse_id, timeout_minutes ORDER BY began
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )) AS stopped
    FROM runs CROSS JOIN (SELECT unnest([5, 10, 30, 60]) AS timeout_minutes)
)
SELECT warehouse_id, timeout_minutes,
    least(count(began), 1) + count(*) FILTER (stopped > 0) AS starts,
    ifnull((max(ended) - min(began) - sum(stopped)) / 3600000000 + timeout_minutes / 60, 0)
        AS running_hours,
    billed_usd,
    running_hours * any_value(rate) AS estimated_usd,
    billed_usd - estimated_usd AS saving_usd
FROM (
    SELECT warehouse_id, sum(hour_usd) AS billed_usd, avg(hour_usd) AS rate FROM billed GROUP BY 1
)
CROSS JOIN (SELECT unnest([5, 10, 30, 60]) AS timeout_minutes)
LEFT JOIN stops USING (warehouse_id, timeout_minutes)
GROUP BY warehouse_id, timeout_minutes, billed_usd
