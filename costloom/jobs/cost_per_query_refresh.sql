SELECT statement_id, query_date,
    usd AS cost_usd,
    first_hour_usd::DOUBLE * fraction AS previous_usd,
    if(first_hour_usd IS NULL, 'INSERTED', if(first_hour_usd = hour_usd, 'UNCHANGED', 'UPDATED'))
        AS change
FROM costed
LEFT JOIN (
    SELECT warehouse_id, hour_start, sum(usd) AS first_hour_usd
    FROM charged
    WHERE on_warehouse AND greatest(ingestion_date, hour_start::DATE) <= DATE '2025-01-31'
    GROUP BY ALL
) USING (warehouse_id, hour_start)
