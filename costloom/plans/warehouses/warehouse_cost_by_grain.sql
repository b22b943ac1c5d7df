SELECT grain, date_trunc(grain, usage_date)::DATE AS time_key, warehouse_id,
    sum(usd) AS cost_usd,
    sum(usage_quantity) AS dbus
FROM charged CROSS JOIN (SELECT unnest(['Day', 'Week', 'Month', 'Quarter', 'Year']) AS grain)
WHERE on_warehouse
GROUP BY ALL
