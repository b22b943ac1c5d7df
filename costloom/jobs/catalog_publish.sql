SELECT object_name, tenant_key, count(*) AS row_count, sum(usd) AS cost_usd
FROM (
    SELECT 'cpq_core' AS object_name, tenant_key, usd FROM costed
    UNION ALL
    SELECT 'tenant_key_mapping', tenant_id, NULL FROM tenant_key_mapping
    UNION ALL
    SELECT 'v_tenant_key_resolver', coalesce(tag, tenant_id, principal, 'Unattributable'), NULL
    FROM metered LEFT JOIN unended_mappings ON principal_name = principal
)
GROUP BY ALL
