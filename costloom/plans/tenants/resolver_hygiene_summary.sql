SELECT
    CASE coalesce(tag, tenant_id, principal)
        WHEN tag THEN 'TAG'
        WHEN tenant_id THEN 'MAPPING'
        WHEN principal THEN 'FALLBACK_IDENTITY'
        ELSE 'UNATTRIBUTABLE'
    END AS resolution_method,
    count(*) AS row_count,
    sum(usage_quantity)::DECIMAL(38, 2) AS total_dbus,
    ((20000 * row_count // sum(count(*)) OVER () + 1) // 2)::DECIMAL(35, 0) * 0.01 AS pct_rows
FROM metered LEFT JOIN unended_mappings ON principal_name = principal
WHERE is_recent
GROUP BY resolution_method
