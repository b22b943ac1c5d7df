WITH
-- Usage rows, numbered so that copies can be told apart.
metered AS MATERIALIZED (
    SELECT *,
        row_number() OVER () AS line_no,
        usage_metadata.warehouse_id AS warehouse_id,
        billing_origin_product = 'SQL' AND warehouse_id IS NOT NULL AS on_warehouse,
        date_trunc('hour', usage_end_time) AS hour_start,
        date_trunc('month', usage_date)::DATE AS month,
        custom_tags['tenant'] AS tag,
        identity_metadata.run_as AS principal,
        usage_date BETWEEN DATE '2025-01-17' AND DATE '2025-02-16' AS is_recent
    FROM billing_usage
),
rates AS (
    SELECT * EXCLUDE (pricing), pricing.effective_list."default" AS amount FROM list_prices
),
-- One row for each usage row and price that covers it, or one if none does.
charged AS (
    SELECT metered.*, rates.price_start_time, rates.amount,
        usage_quantity::DECIMAL(24, 6) * ifnull(amount, 0) AS usd
    FROM metered
    LEFT JOIN rates
        ON rates.currency_code = 'USD'
        AND (rates.sku_name, rates.usage_unit) = (metered.sku_name, metered.usage_unit)
        AND rates.price_start_time <= metered.usage_end_time
        AND ifnull(metered.usage_end_time <= rates.price_end_time, true)
),
-- Every SKU on every day from the first usage to the last.
sku_days AS (
    SELECT sku_name, usage_date, ifnull(sum(usd), 0) AS cost_usd
    FROM (SELECT DISTINCT sku_name FROM billing_usage)
    CROSS JOIN (
        SELECT unnest(generate_series(min(usage_date), max(usage_date), INTERVAL 1 DAY))::DATE
            AS usage_date
        FROM billing_usage
    )
    LEFT JOIN charged USING (sku_name, usage_date)
    GROUP BY ALL
),
billed AS (
    SELECT warehouse_id, hour_start, sum(usd) AS hour_usd, sum(usage_quantity) AS hour_units
    FROM charged WHERE on_warehouse GROUP BY ALL
),
executed AS (
    SELECT *,
        compute.warehouse_id AS warehouse_id,
        date_trunc('hour', start_time) AS hour_start,
        start_time::DATE AS query_date,
        date_trunc('month', start_time)::DATE AS month,
        query_tags['tenant'] AS tag,
        ifnull(tag, executed_by) AS tenant_key,
        ifnull(total_task_duration_ms, ifnull(execution_duration_ms, 0)) AS compute_ms,
        execution_status = 'FINISHED' AS is_finished,
        query_date BETWEEN DATE '2025-01-17' AND DATE '2025-02-16' AS is_recent,
        list_filter([
            {kind: 'JOB', id: query_source.job_info.job_id},
            {kind: 'DASHBOARD', id: query_source.dashboard_id},
            {kind: 'NOTEBOOK', id: query_source.notebook_id},
            {kind: 'GENIE', id: query_source.genie_space_id},
            {kind: 'ALERT', id: query_source.alert_id},
            {kind: 'SAVED_QUERY', id: query_source.sql_query_id}
        ], lambda candidate: candidate.id IS NOT NULL)[1] AS issuer,
        ifnull(issuer['kind'], 'DIRECT') AS query_source_type,
        issuer['id'] AS query_source_id
    FROM query_history
),
-- Statements of any status with their share of a billed hour. Going through text gives the double
-- nearest to the exact amount.
costed AS (
    SELECT *,
        (sum(compute_ms) OVER (PARTITION BY warehouse_id, hour_start))::BIGINT AS hour_ms,
        if(hour_ms > 0, compute_ms / hour_ms, 0) AS fraction,
        hour_usd::VARCHAR::DOUBLE * fraction + 0.0::DOUBLE AS usd,
        hour_units::VARCHAR::DOUBLE * fraction + 0.0::DOUBLE AS units
    FROM executed JOIN billed USING (warehouse_id, hour_start)
),
-- Finished statements with their share of a billed hour that has finished compute time.
shared AS (
    SELECT *,
        hour_usd::DOUBLE * compute_ms / hour_ms AS usd,
        hour_units::DOUBLE * compute_ms / hour_ms AS units
    FROM (
        SELECT *, sum(compute_ms) OVER (PARTITION BY warehouse_id, hour_start) AS hour_ms
        FROM executed JOIN billed USING (warehouse_id, hour_start)
        WHERE is_finished
    )
    WHERE hour_ms > 0
),
newest_states AS (
    SELECT DISTINCT ON (workspace_id, warehouse_id) *,
        warehouse_name || ' (id:' || warehouse_id || ')' AS warehouse_name_display,
        if(delete_time IS NULL, 'Active', 'Deleted') AS wh_status
    FROM warehouses ORDER BY change_time DESC
),
newest_states_by_id AS (
    SELECT DISTINCT ON (warehouse_id) * EXCLUDE (workspace_id)
    FROM warehouses ORDER BY change_time DESC, workspace_id DESC
),
unended_mappings AS (
    SELECT * FROM tenant_key_mapping WHERE ifnull(effective_to > DATE '2025-02-16', true)
),
todays_tenants AS (
    SELECT DISTINCT ON (principal_name) principal_name, tenant_id
    FROM unended_mappings ORDER BY effective_from DESC, tenant_id
),
-- The mapped tenant of each principal on each day on which it used anything.
daily_tenants AS (
    SELECT DISTINCT ON (principal, day) principal, day, tenant_id
    FROM (
        SELECT principal, usage_date AS day FROM metered
        UNION
        SELECT executed_by, query_date FROM executed
    )
    JOIN tenant_key_mapping
        ON principal_name = principal AND effective_from <= day AND ifnull(day < effective_to, true)
    ORDER BY effective_from DESC, tenant_id
),
-- What is on the bills: each statement with a share, and each usage row that no share covers.
bill_items AS (
    SELECT *, ifnull(tag, tenant_id) AS payer
    FROM (
        SELECT month, query_date AS day, tag, executed_by AS principal, 'QUERY_SHARE' AS basis, usd,
            NULL::DATE AS ingestion_date
        FROM shared
        UNION ALL
        SELECT month, usage_date, tag, principal, 'DIRECT', sum(usd)::DOUBLE, ingestion_date
        FROM charged
        WHERE NOT on_warehouse OR NOT EXISTS (
            FROM shared
            WHERE (shared.warehouse_id, shared.hour_start)
                = (charged.warehouse_id, charged.hour_start)
        )
        GROUP BY line_no, month, usage_date, tag, principal, ingestion_date
    )
    LEFT JOIN daily_tenants USING (principal, day)
)
