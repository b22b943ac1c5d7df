SELECT statement_id, tenant_key, cost_rank,
    usd AS cost_usd,
    0.85 * usd AS discounted_usd,
    client_application AS group_key_value,
    strftime(start_time, '%Y-%m-%d %H:00:00') AS time_agg_key
FROM costed
JOIN (
    SELECT name, row_number() OVER (ORDER BY sum(usd) DESC, name) AS cost_rank
    FROM (SELECT ifnull(tenant_key, statement_id) AS name, usd FROM costed)
    GROUP BY name
) ON name = ifnull(tenant_key, statement_id)
WHERE cost_rank <= 25
