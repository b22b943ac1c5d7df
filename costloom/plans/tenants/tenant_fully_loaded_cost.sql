WITH used AS (
    SELECT month, warehouse_id, ifnull(tenant_key, 'Unattributable') AS payer,
        sum(usd) AS direct,
        sum(compute_ms) / sum(sum(compute_ms)) OVER (PARTITION BY month, warehouse_id) AS portion
    FROM shared
    GROUP BY month, warehouse_id, payer
),
unused AS (
    SELECT date_trunc('month', hour_start)::DATE AS month, warehouse_id, sum(hour_usd) AS idle
    FROM billed ANTI JOIN shared USING (warehouse_id, hour_start)
    GROUP BY ALL
)
SELECT month, warehouse_id,
    ifnull(payer, 'Unattributable') AS tenant_key,
    ifnull(direct, 0) AS direct_usd,
    ifnull(idle, 0)::DOUBLE * ifnull(portion, 1) AS idle_usd,
    direct_usd + idle_usd AS total_usd
FROM used FULL JOIN unused USING (month, warehouse_id)
