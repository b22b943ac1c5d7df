WITH arrivals AS (
    SELECT charged.ingestion_date, shared.month, query_date AS day, shared.tag,
        executed_by AS principal, 'QUERY_SHARE' AS basis,
        charged.usd::DOUBLE * compute_ms / hour_ms AS usd
    FROM shared JOIN charged USING (warehouse_id, hour_start)
    WHERE on_warehouse
    UNION ALL
    SELECT ingestion_date, month, day, tag, principal, basis, usd
    FROM bill_items WHERE basis = 'DIRECT'
)
SELECT date_trunc('month', ingestion_date)::DATE AS bill_month, month,
    coalesce(tag, tenant_id, principal, 'Unattributable') AS tenant_key, basis,
    if(sum(usd) > 0, 'DEBIT', 'CREDIT') AS line_type,
    sum(usd) AS list_usd,
    0.85 * sum(usd) AS net_usd
FROM arrivals LEFT JOIN daily_tenants USING (principal, day)
WHERE bill_month > month
GROUP BY bill_month, month, tenant_key, basis
HAVING abs(list_usd) > 0.000001
