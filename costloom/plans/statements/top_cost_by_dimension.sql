SELECT dimension, rank_key,
    row_number() OVER (PARTITION BY dimension ORDER BY sum(usd) DESC, rank_key) AS cost_rank,
    sum(usd) AS cost_usd,
    count(*) AS statements
FROM (
    SELECT usd,
        unnest(['Executed By', 'Tenant', 'Source Type', 'Object Id', 'Statement Id']) AS dimension,
        unnest([
            ifnull(name, statement_id)
            FOR name IN [executed_by, tenant_key, query_source_type, query_source_id, statement_id]
        ]) AS rank_key
    FROM costed
)
GROUP BY dimension, rank_key
QUALIFY cost_rank <= 25
