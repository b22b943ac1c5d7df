WITH owned AS (SELECT ifnull(tag, 'Untagged') AS tenant, month, usd FROM charged),
grid AS (
    SELECT tenant, month, ifnull(sum(usd), 0) AS cost_usd
    FROM (SELECT DISTINCT tenant FROM owned)
    CROSS JOIN (
        SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
        FROM owned
    )
    LEFT JOIN owned USING (tenant, month)
    GROUP BY ALL
)
SELECT *,
    lag(cost_usd) OVER (PARTITION BY tenant ORDER BY month) AS previous_usd,
    cost_usd - previous_usd AS change_usd,
    row_number() OVER (PARTITION BY month ORDER BY cost_usd DESC, tenant) AS month_rank
FROM grid
