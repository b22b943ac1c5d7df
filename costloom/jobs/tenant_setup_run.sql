SELECT source,
    CASE
        WHEN tag IS NOT NULL THEN 'TAG'
        WHEN principal IS NULL THEN 'UNATTRIBUTABLE'
        WHEN principal IN (SELECT principal_name FROM unended_mappings) THEN 'MAPPING'
        ELSE 'FALLBACK_IDENTITY'
    END AS resolution_method,
    count(*) AS row_count,
    count(DISTINCT principal) AS principals,
    ((20000 * row_count // sum(count(*)) OVER (PARTITION BY source) + 1) // 2)::DECIMAL(35, 0)
        * 0.01 AS pct_rows
FROM (
    SELECT 'USAGE' AS source, tag, principal FROM metered WHERE is_recent
    UNION ALL
    SELECT 'QUERY', tag, executed_by FROM executed
    WHERE is_recent AND is_finished AND warehouse_id IS NOT NULL
)
GROUP BY source, resolution_method
