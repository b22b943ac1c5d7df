SELECT 'billing_total_sql_warehouses' AS check_label,
    sum(usage_quantity::DECIMAL(24, 6) * amount)::DECIMAL(38, 2) AS cost_usd
FROM metered JOIN rates USING (sku_name, usage_unit)
WHERE on_warehouse AND is_recent AND price_end_time IS NULL
