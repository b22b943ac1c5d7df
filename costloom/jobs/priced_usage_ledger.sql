SELECT DISTINCT ON (usage_record_id) usage_record_id, usage_date, metered.sku_name, usage_quantity,
    price_start_time,
    amount AS unit_price,
    usage_quantity::DECIMAL(24, 6) * ifnull(amount, 0) AS cost_usd
FROM metered
LEFT JOIN rates
    ON rates.currency_code = 'USD'
    AND (rates.sku_name, rates.usage_unit) = (metered.sku_name, metered.usage_unit)
    AND rates.price_start_time <= metered.usage_end_time
    AND ifnull(metered.usage_end_time < rates.price_end_time, true)
ORDER BY price_start_time DESC
