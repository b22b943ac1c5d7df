-- Decimals divide as doubles, so the percentage is worked out in whole numbers.
SELECT time_key, tagged_usd, untagged_usd,
    (sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))))
        ::DECIMAL(35, 0) * 0.01 AS tagged_pct,
    tenants
FROM (
    SELECT date_trunc('week', usage_date)::DATE AS time_key,
        sum(if(tag IS NULL, 0, usd)) AS tagged_usd,
        sum(if(tag IS NULL, usd, 0)) AS untagged_usd,
        count(DISTINCT tag) AS tenants,
        (tagged_usd * 100000000000000)::HUGEINT AS part,
        nullif((sum(usd) * 100000000000000)::HUGEINT, 0) AS whole
    FROM charged
    GROUP BY time_key
)
