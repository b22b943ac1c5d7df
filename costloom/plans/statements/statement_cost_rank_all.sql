SELECT statement_id, warehouse_id,
    usd AS cost_usd,
    row_number() OVER (ORDER BY usd DESC, statement_id) AS cost_rank
FROM costed
