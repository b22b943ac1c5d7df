SELECT sku_name,
    last_date + ahead::INTEGER AS forecast_date,
    slope AS slope_usd_per_day,
    mean_usd + slope * (ahead + (days - 1) / 2) AS forecast_usd
FROM (
    SELECT sku_name, max(usage_date) AS last_date, count(*) AS days, avg(cost_usd) AS mean_usd,
        if(count(*) > 1, regr_slope(cost_usd, usage_date - DATE '2025-01-01'), 0) AS slope
    FROM sku_days
    GROUP BY sku_name
)
CROSS JOIN generate_series(1, 30) AS horizon(ahead)
