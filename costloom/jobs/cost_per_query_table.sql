SELECT query_date, warehouse_id,
    count(*) AS statements,
    sum(compute_ms)::BIGINT AS compute_ms,
    sum(usd) AS cost_usd,
    max(usd) AS max_statement_usd
FROM costed
GROUP BY ALL
