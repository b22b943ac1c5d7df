-- The n-th retraction of an amount is paired with its n-th charge.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY subject, is_retraction) AS turn
    FROM (
        SELECT DISTINCT ON (usage_record_id) usage_date, sku_name, usage_unit,
            record_type = 'RETRACTION' AS is_retraction,
            if(is_retraction, -usage_quantity, usage_quantity) AS quantity,
            (
                usage_date, sku_name, usage_unit, workspace_id, warehouse_id, usage_start_time,
                usage_end_time, quantity
            )::VARCHAR AS subject
        FROM metered
    )
)
SELECT usage_date, sku_name, usage_unit,
    count(*) AS retractions,
    count(*) - count(is_charged) AS unmatched,
    sum(if(is_charged, 0, quantity)) AS unmatched_quantity
FROM numbered
LEFT JOIN (SELECT subject, turn, true AS is_charged FROM numbered WHERE NOT is_retraction)
    USING (subject, turn)
WHERE is_retraction
GROUP BY ALL
