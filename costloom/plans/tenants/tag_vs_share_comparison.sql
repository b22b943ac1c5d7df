SELECT ifnull(tag, 'Untagged') AS tenant,
    ifnull(sum(by_tag), 0) AS by_tag_usd,
    ifnull(sum(by_share), 0) AS by_share_usd,
    if(count(DISTINCT side) = 2, 'BOTH', any_value(side)) AS found_in
FROM (
    SELECT tag, usd AS by_tag, 'TAG' AS side FROM charged WHERE on_warehouse
    UNION ALL BY NAME
    SELECT tag, usd AS by_share, 'SHARE' AS side FROM shared
)
GROUP BY tenant
