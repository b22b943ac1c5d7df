SELECT if(payer IN (SELECT tenant_id FROM tenant_key_mapping), payer, NULL) AS tenant_id,
    count(*) FILTER (basis = 'QUERY_SHARE') AS statement_lines,
    count(*) FILTER (basis = 'DIRECT') AS usage_lines,
    min(day) AS first_date,
    max(day) AS last_date,
    sum(usd) AS list_usd
FROM bill_items
GROUP BY 1
