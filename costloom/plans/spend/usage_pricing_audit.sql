SELECT usage_date, sku_name, usage_unit, finding,
    count(*) FILTER (place = 1) AS usage_rows,
    sum(usage_quantity) FILTER (place = 1) AS quantity,
    sum(if(place > 1, usd, 0)) AS excess_usd
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY line_no ORDER BY price_start_time DESC) AS place,
        CASE count(price_start_time) OVER (PARTITION BY line_no)
            WHEN 0 THEN 'NO_PRICE'
            WHEN 1 THEN if(amount IS NULL, 'NO_AMOUNT', NULL)
            ELSE 'SEVERAL_PRICES'
        END AS finding
    FROM charged
)
WHERE finding IS NOT NULL
GROUP BY ALL
