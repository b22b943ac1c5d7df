WITH timed AS (
    SELECT statement_id, warehouse_id, ifnull(tenant_key, 'Unattributable') AS tenant,
        epoch_us(start_time) AS arrived,
        arrived + 1000 * greatest(ifnull(waiting_at_capacity_duration_ms, 0), 0) AS admitted,
        epoch_us(end_time) AS ended
    FROM executed WHERE warehouse_id IS NOT NULL
),
-- The stretches in which nothing starts or ends on a warehouse.
stretches AS (
    SELECT *, lead(instant) OVER (PARTITION BY warehouse_id ORDER BY instant) - instant AS length
    FROM (SELECT DISTINCT warehouse_id, unnest([arrived, admitted, ended]) AS instant FROM timed)
),
blamed AS (
    SELECT stretches.warehouse_id, waiting.statement_id,
        waiting.tenant AS waiting_tenant, running.tenant AS running_tenant,
        length / count(*) OVER (PARTITION BY waiting.statement_id, instant) AS micros
    FROM stretches
    JOIN timed AS waiting ON waiting.warehouse_id = stretches.warehouse_id
        AND waiting.arrived <= instant AND instant < waiting.admitted
    LEFT JOIN timed AS running ON running.warehouse_id = stretches.warehouse_id
        AND running.admitted <= instant AND instant < running.ended
)
SELECT warehouse_id, waiting_tenant, running_tenant,
    count(DISTINCT statement_id) AS delayed_statements,
    sum(micros) / 1000 AS wait_ms
FROM blamed
GROUP BY ALL
