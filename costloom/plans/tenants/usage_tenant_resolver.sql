SELECT usage_record_id, workspace_id, usage_date, billing_origin_product, sku_name,
    usage_quantity, usage_unit,
    principal AS run_as_principal,
    tag AS tag_tenant,
    tenant_id AS mapped_tenant_id,
    tenant_name AS mapped_tenant_name,
    coalesce(tag, tenant_id, principal, 'Unattributable') AS tenant_key,
    coalesce(tag, tenant_name, principal, 'Unattributable') AS tenant_display_name,
    CASE tenant_key
        WHEN tag THEN 'TAG'
        WHEN tenant_id THEN 'MAPPING'
        WHEN principal THEN 'FALLBACK_IDENTITY'
        ELSE 'UNATTRIBUTABLE'
    END AS resolution_method
FROM metered LEFT JOIN unended_mappings ON principal_name = principal
