SELECT usage_record_id, usage_date, usage_quantity,
    tenant_id AS mapped_tenant_id,
    coalesce(tag, tenant_id, metered.principal, 'Unattributable') AS tenant_key,
    CASE tenant_key
        WHEN tag THEN 'TAG'
        WHEN tenant_id THEN 'MAPPING'
        WHEN metered.principal THEN 'FALLBACK_IDENTITY'
        ELSE 'UNATTRIBUTABLE'
    END AS resolution_method
FROM metered
LEFT JOIN daily_tenants ON daily_tenants.principal = metered.principal AND day = usage_date
