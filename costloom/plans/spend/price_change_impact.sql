SELECT *,
    quantity * current_price AS current_usd,
    current_usd - billed_usd AS difference_usd
FROM (
    SELECT month, sku_name, usage_unit, sum(usage_quantity) AS quantity FROM metered GROUP BY ALL
)
NATURAL JOIN (SELECT month, sku_name, usage_unit, sum(usd) AS billed_usd FROM charged GROUP BY ALL)
NATURAL LEFT JOIN (
    SELECT DISTINCT ON (sku_name, usage_unit) sku_name, usage_unit, amount AS current_price
    FROM rates
    WHERE currency_code = 'USD' AND price_end_time IS NULL
    ORDER BY price_start_time DESC
)
