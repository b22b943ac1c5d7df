WITH lines AS (
    SELECT line_no, tag, sku_name, usage_unit, usage_quantity,
        usage_date > DATE '2025-02-16' - 28 AS is_current,
        sum(usd) AS usd
    FROM charged
    WHERE DATE '2025-02-16' - usage_date BETWEEN 0 AND 55
    GROUP BY ALL
),
skus AS (
    SELECT ifnull(tag, 'Untagged') AS tenant,
        sum(if(is_current, 0, usd)) AS old_usd,
        sum(if(is_current, usd, 0)) AS new_usd,
        sum(if(is_current, 0, usage_quantity)) AS old_quantity,
        sum(if(is_current, usage_quantity, 0)) AS new_quantity,
        least(old_quantity, new_quantity) > 0 AS is_kept
    FROM lines
    GROUP BY tenant, sku_name, usage_unit
)
SELECT tenant,
    sum(old_usd) AS previous_usd,
    sum(new_usd) AS current_usd,
    sum(if(is_kept, (new_quantity - old_quantity) * (old_usd / old_quantity), 0)) AS volume_usd,
    sum(if(is_kept, new_quantity * (new_usd / new_quantity - old_usd / old_quantity), 0))
        AS price_usd,
    sum(if(is_kept, 0, new_usd - old_usd))::DOUBLE AS mix_usd
FROM skus
GROUP BY tenant
