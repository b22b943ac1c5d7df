SELECT ingestion_date, billing_origin_product,
    count(*) AS records,
    sum(usage_quantity) AS quantity,
    min(usage_date) AS earliest_usage_date,
    count(*) FILTER (ingestion_date > usage_date + 1) AS late_records
FROM (SELECT DISTINCT ON (usage_record_id) * FROM billing_usage)
GROUP BY ALL
