WITH favourites AS (
    SELECT DISTINCT ON (executed_by) executed_by, tag AS tenant_id, count(*) AS agreeing_statements
    FROM executed
    WHERE tag IS NOT NULL
    GROUP BY executed_by, tag
    ORDER BY agreeing_statements DESC, tag
)
SELECT executed_by AS principal_name,
    coalesce(
        (
            SELECT earlier.principal_type FROM tenant_key_mapping AS earlier
            WHERE earlier.principal_name = executed_by
                AND earlier.principal_type IN ('SP', 'USER', 'GROUP')
            ORDER BY earlier.effective_from DESC, earlier.principal_type DESC LIMIT 1
        ),
        if(lower(executed_by) ~ '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}', 'SP', NULL),
        if(executed_by LIKE '%@%', 'USER', 'GROUP')
    ) AS principal_type,
    tenant_id,
    NULL::VARCHAR AS tenant_name,
    greatest(
        min(query_date) FILTER (tag IS NULL),
        (
            SELECT max(earlier.effective_to) FROM tenant_key_mapping AS earlier
            WHERE earlier.principal_name = executed_by
        )
    ) AS effective_from,
    NULL::DATE AS effective_to,
    'Suggested from statement tags' AS notes,
    count(*) - count(tag) AS untagged_statements,
    count(tag) AS tagged_statements,
    agreeing_statements
FROM executed JOIN favourites USING (executed_by)
WHERE executed_by NOT IN (SELECT principal_name FROM unended_mappings)
    AND tenant_id IN (SELECT tenant_id FROM tenant_key_mapping)
    AND agreeing_statements >= 3
GROUP BY executed_by, tenant_id, agreeing_statements
HAVING untagged_statements > 0 AND 5 * agreeing_statements >= 4 * tagged_statements
