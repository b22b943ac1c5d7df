SELECT month,
    ifnull(todays_tenants.tenant_id, charged.principal) AS current_tenant,
    ifnull(daily_tenants.tenant_id, charged.principal) AS dated_tenant,
    count(DISTINCT line_no) AS usage_rows,
    count(DISTINCT charged.principal) AS principals,
    sum(usd) AS cost_usd
FROM charged
LEFT JOIN todays_tenants ON principal_name = charged.principal
LEFT JOIN daily_tenants ON daily_tenants.principal = charged.principal AND day = usage_date
WHERE tag IS NULL AND current_tenant <> dated_tenant
GROUP BY ALL
