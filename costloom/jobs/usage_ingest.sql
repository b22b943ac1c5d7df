SELECT usage_date,
    CASE
        WHEN usage_end_time < usage_start_time THEN 'BAD_INTERVAL'
        WHEN usage_date <> usage_start_time::DATE THEN 'BAD_DATE'
        WHEN sign(usage_quantity) = if(record_type = 'RETRACTION', 1, -1) THEN 'BAD_SIGN'
        ELSE 'ACCEPTED'
    END AS status,
    count(*) FILTER (delivery = 1) AS records,
    count(*) FILTER (delivery > 1) AS repeats_dropped,
    sum(usage_quantity) FILTER (delivery = 1) AS quantity
FROM (SELECT *, row_number() OVER (PARTITION BY usage_record_id) AS delivery FROM billing_usage)
GROUP BY ALL
