WITH active AS (
    SELECT warehouse_id, hour_start, sum(compute_ms) > 0 AS is_active
    FROM executed WHERE is_finished AND is_recent GROUP BY ALL
),
-- Decimals divide as doubles, so the percentage is worked out in whole numbers.
totals AS (
    SELECT ifnull(sum(usd), 0) AS billed_usd,
        ifnull(sum(if(is_active, usd, 0)), 0)::DOUBLE AS allocated_usd,
        ifnull(sum(if(is_active, 0, usd)), 0) AS unallocated_usd,
        (unallocated_usd * 100000000000000)::HUGEINT AS part,
        nullif((billed_usd * 100000000000000)::HUGEINT, 0) AS whole
    FROM charged LEFT JOIN active USING (warehouse_id, hour_start)
    WHERE on_warehouse AND is_recent
)
SELECT billed_usd, allocated_usd, unallocated_usd,
    (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))
        ::DECIMAL(35, 0) * 0.01 AS delta_pct,
    ifnull(100 * abs(part) < abs(whole), false) AS within_target
FROM totals
