SELECT month,
    ifnull(tag, 'Untagged') AS tenant,
    sum(if(is_late, 0, usd)) AS at_close_usd,
    sum(if(is_late AND record_type = 'ORIGINAL', usd, 0)) AS late_original_usd,
    sum(if(is_late AND record_type <> 'ORIGINAL', usd, 0)) AS correction_usd,
    sum(usd) AS final_usd,
    count(DISTINCT line_no) FILTER (is_late) AS late_rows
FROM (SELECT *, ingestion_date >= month + INTERVAL 1 MONTH AS is_late FROM charged)
GROUP BY ALL
HAVING bool_or(is_late)
