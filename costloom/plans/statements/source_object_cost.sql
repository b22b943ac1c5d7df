SELECT workspace_id, query_source_type, query_source_id,
    count(*) AS statements,
    count(DISTINCT executed_by) AS principals,
    sum(usd) AS cost_usd,
    sum(if(is_finished, 0, usd)) AS unfinished_usd
FROM costed
GROUP BY ALL
