WITH costliest AS (
    SELECT ifnull(tag, 'Untagged') AS name FROM charged
    GROUP BY name ORDER BY sum(usd) DESC, name LIMIT 10
)
SELECT usage_date AS time_key,
    ifnull(costliest.name, 'Other (not top-N)') AS tenant,
    (tag IS NOT NULL)::INTEGER AS is_tagged,
    sum(usd) AS cost_usd,
    sum(usage_quantity) AS dbus,
    'TAG' AS tag_resolution_method
FROM charged LEFT JOIN costliest ON costliest.name = ifnull(tag, 'Untagged')
GROUP BY ALL
