SELECT today.sku_name, today.usage_date, today.cost_usd,
    count(*)::INTEGER AS days_averaged,
    sum(recent.cost_usd)::DOUBLE / count(*) AS moving_avg_usd
FROM sku_days AS today
JOIN sku_days AS recent
    ON recent.sku_name = today.sku_name AND today.usage_date - recent.usage_date BETWEEN 0 AND 6
GROUP BY ALL
