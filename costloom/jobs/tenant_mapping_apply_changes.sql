WITH counted AS (
    SELECT DISTINCT ON (principal_name, effective_from) * EXCLUDE (change_id)
    FROM mapping_changes
    WHERE COLUMNS(['principal_name', 'tenant_id', 'effective_from']) IS NOT NULL
        AND principal_type IN ('SP', 'USER', 'GROUP')
    ORDER BY change_id DESC
),
existing AS (
    SELECT *, cut IS NOT NULL AND ifnull(effective_to > cut, true) AS is_closed
    FROM (SELECT DISTINCT * FROM tenant_key_mapping)
    NATURAL LEFT JOIN (SELECT principal_name, min(effective_from) AS cut FROM counted GROUP BY ALL)
    WHERE ifnull(effective_from < cut, true)
)
SELECT * EXCLUDE (cut, is_closed) REPLACE (if(is_closed, cut, effective_to) AS effective_to),
    if(is_closed, 'CLOSED', 'KEPT') AS action
FROM existing
UNION ALL BY NAME
SELECT *,
    (
        SELECT min(effective_from) FROM counted AS later
        WHERE later.principal_name = counted.principal_name
            AND later.effective_from > counted.effective_from
    ) AS effective_to,
    'INSERTED' AS action
FROM counted
