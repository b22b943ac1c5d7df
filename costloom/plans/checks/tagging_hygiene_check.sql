SELECT if(tag IS NULL, if(principal IS NULL, 'UNATTRIBUTABLE', 'IDENTITY_FALLBACK'), 'TAG')
        AS resolution_status,
    count(*) AS row_count,
    sum(usage_quantity)::DECIMAL(38, 2) AS total_dbus,
    ((20000 * row_count // sum(count(*)) OVER () + 1) // 2)::DECIMAL(35, 0) * 0.01 AS pct_rows
FROM metered
WHERE is_recent
GROUP BY resolution_status
