SELECT *, (cost_usd - baseline_usd) / stddev_usd AS z_score
FROM (
    SELECT today.sku_name, today.usage_date, today.cost_usd,
        avg(earlier.cost_usd) AS baseline_usd,
        stddev_samp(earlier.cost_usd) AS stddev_usd
    FROM sku_days AS today
    JOIN sku_days AS earlier
        ON earlier.sku_name = today.sku_name
        AND today.usage_date - earlier.usage_date BETWEEN 1 AND 28
    GROUP BY ALL
    HAVING count(*) = 28 AND count(DISTINCT earlier.cost_usd) > 1
)
WHERE z_score > 3
