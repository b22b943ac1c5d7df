WITH touched AS (
    SELECT statement_id, warehouse_id, start_time, end_time, compute_ms,
        unnest(
            if(end_time > start_time, range(hour_start, end_time, INTERVAL 1 HOUR), [hour_start])
        ) AS clock_hour
    FROM executed
    WHERE warehouse_id IS NOT NULL
),
weighted AS (
    SELECT *,
        epoch_us(least(end_time, clock_hour + INTERVAL 1 HOUR))
            - epoch_us(greatest(start_time, clock_hour)) AS inside,
        epoch_us(end_time) - epoch_us(start_time) AS length,
        compute_ms * if(length > 0, inside / length, 1) AS weight
    FROM touched
),
totalled AS (
    SELECT *, sum(weight) OVER (PARTITION BY warehouse_id, clock_hour) AS hour_weight FROM weighted
)
SELECT statement_id, warehouse_id,
    count(*) AS hours_touched,
    sum(if(hour_weight > 0, ifnull(hour_usd, 0) * weight / hour_weight, 0)) AS cost_usd
FROM totalled
LEFT JOIN (
    SELECT warehouse_id, date_trunc('hour', usage_start_time) AS clock_hour, sum(usd) AS hour_usd
    FROM charged WHERE on_warehouse GROUP BY ALL
) USING (warehouse_id, clock_hour)
GROUP BY ALL
