WITH hours AS (
    SELECT warehouse_id, count(*) AS billed_hours, count(*) - count(is_finished) AS idle_hours
    FROM billed
    NATURAL LEFT JOIN (
        SELECT DISTINCT warehouse_id, hour_start, is_finished FROM executed WHERE is_finished
    )
    GROUP BY warehouse_id
),
counted AS (
    SELECT warehouse_id, ifnull(warehouse_size, 'Unknown') AS warehouse_size,
        billed_hours, idle_hours,
        count(statement_id) AS statements,
        count(*) FILTER (waiting_at_capacity_duration_ms > 0) AS queued,
        count(*) FILTER (spilled_local_bytes > 0) AS spilled
    FROM hours
    LEFT JOIN newest_states_by_id USING (warehouse_id)
    LEFT JOIN executed USING (warehouse_id)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN 10 * queued > statements OR 20 * spilled > statements THEN 'UPSIZE'
        WHEN 10 * idle_hours > 3 * billed_hours THEN 'DOWNSIZE'
        ELSE 'OK'
    END AS sizing_flag
FROM counted
