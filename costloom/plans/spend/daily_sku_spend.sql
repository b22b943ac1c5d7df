SELECT usage_date, sku_name, usage_unit,
    sum(usd) AS cost_usd,
    sum(usage_quantity) AS quantity,
    sum(sum(usd)) OVER (PARTITION BY usage_date) AS day_total_usd
FROM charged
GROUP BY usage_date, sku_name, usage_unit
