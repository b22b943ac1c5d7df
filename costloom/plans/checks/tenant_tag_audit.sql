WITH meant AS (
    SELECT line_no, usd,
        tag IS NULL AS is_misfiled,
        ifnull(tag, list_min([
            entry.value FOR entry IN map_entries(custom_tags) IF trim(entry.key, ' ') ILIKE 'tenant'
        ])) AS written
    FROM charged
    WHERE tag IS NULL OR tag NOT IN (SELECT tenant_id FROM tenant_key_mapping)
),
matched AS (
    SELECT *,
        (
            SELECT min(tenant_id) FROM tenant_key_mapping
            WHERE translate(trim(tenant_id, ' '), capitals, lower(capitals))
                = translate(trim(written, ' '), capitals, lower(capitals))
        ) AS likely_tenant
    FROM meant CROSS JOIN (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals)
    WHERE written IS NOT NULL
)
SELECT written AS tag,
    CASE
        WHEN is_misfiled THEN 'WRONG_KEY'
        WHEN trim(written, ' ') = '' THEN 'BLANK'
        ELSE if(likely_tenant IS NULL, 'UNKNOWN_TENANT', 'MISSPELT')
    END AS finding,
    likely_tenant,
    count(DISTINCT line_no) AS usage_rows,
    sum(usd) AS cost_usd
FROM matched
GROUP BY ALL
