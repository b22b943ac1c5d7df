SELECT if(tag IS NULL, 'FALLBACK_IDENTITY', 'QUERY_TAG') AS resolution,
    count(*) AS query_count,
    ((20000 * query_count // sum(count(*)) OVER () + 1) // 2)::DECIMAL(35, 0) * 0.01 AS pct_queries
FROM executed
WHERE is_finished AND is_recent AND warehouse_id IS NOT NULL
GROUP BY resolution
