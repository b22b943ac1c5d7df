SELECT tag AS tag_tenant,
    tenant_id AS mapped_tenant_id,
    count(DISTINCT line_no) AS usage_rows,
    count(DISTINCT principal) AS principals,
    sum(usd) AS cost_usd,
    translate(trim(tag, ' '), capitals, lower(capitals))
        = translate(trim(tenant_id, ' '), capitals, lower(capitals)) AS spelling_only
FROM charged
JOIN todays_tenants ON principal_name = principal
CROSS JOIN (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
WHERE tag <> tenant_id
GROUP BY ALL
