SELECT usage_date,
    coalesce(tag, tenant_id, principal, 'Unattributable') AS tenant_key,
    CASE coalesce(tag, tenant_id, principal)
        WHEN tag THEN 'TAG'
        WHEN tenant_id THEN 'MAPPING'
        WHEN principal THEN 'FALLBACK_IDENTITY'
        ELSE 'UNATTRIBUTABLE'
    END AS resolution_method,
    count(DISTINCT line_no) AS usage_rows,
    sum(usd) AS cost_usd
FROM charged LEFT JOIN todays_tenants ON principal_name = principal
GROUP BY ALL
