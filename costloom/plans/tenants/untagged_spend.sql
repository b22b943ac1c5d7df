WITH lines AS (
    SELECT usage_date AS time_key, billing_origin_product,
        if(tag IS NULL, if(principal IS NULL, 'UNATTRIBUTABLE', 'IDENTITY_FALLBACK'), 'TAG')
            AS resolution_method,
        sum(usd) AS cost_usd,
        sum(usage_quantity) AS dbus,
        sum(sum(usd)) OVER (PARTITION BY usage_date) AS total_cost_in_period
    FROM charged
    GROUP BY usage_date, billing_origin_product, sku_name, resolution_method
),
-- Decimals divide as doubles, so the percentage is worked out in whole numbers.
scaled AS (
    SELECT *,
        (cost_usd * 100000000000000)::HUGEINT AS part,
        nullif((total_cost_in_period * 100000000000000)::HUGEINT, 0) AS whole
    FROM lines
)
SELECT * EXCLUDE (part, whole),
    (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))
        ::DECIMAL(35, 0) * 0.01 AS pct_of_total
FROM scaled
