SELECT month, coalesce(payer, principal, 'Unattributable') AS tenant_key, basis,
    sum(usd) AS list_usd,
    0.85 * sum(usd) AS net_usd
FROM bill_items
GROUP BY ALL
