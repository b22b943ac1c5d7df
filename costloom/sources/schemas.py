"""Declared schemas of the input tables. All timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "billing_usage": """
        usage_record_id STRING,
        workspace_id STRING,
        usage_date DATE,
        usage_start_time TIMESTAMP_NTZ,
        usage_end_time TIMESTAMP_NTZ,
        billing_origin_product STRING,
        sku_name STRING,
        usage_unit STRING,
        usage_quantity DECIMAL(18, 6),
        usage_metadata STRUCT<warehouse_id: STRING>,
        custom_tags MAP<STRING, STRING>,
        identity_metadata STRUCT<run_as: STRING>,
        record_type STRING,
        ingestion_date DATE
    """,
    "list_prices": """
        sku_name STRING,
        usage_unit STRING,
        currency_code STRING,
        price_start_time TIMESTAMP_NTZ,
        price_end_time TIMESTAMP_NTZ,
        pricing STRUCT<effective_list: STRUCT<`default`: DECIMAL(18, 8)>>
    """,
    "query_history": """
        statement_id STRING,
        workspace_id STRING,
        executed_by STRING,
        execution_status STRING,
        client_application STRING,
        from_result_cache BOOLEAN,
        start_time TIMESTAMP_NTZ,
        end_time TIMESTAMP_NTZ,
        compute STRUCT<warehouse_id: STRING>,
        query_source STRUCT<
            job_info: STRUCT<job_id: STRING>,
            dashboard_id: STRING,
            notebook_id: STRING,
            genie_space_id: STRING,
            alert_id: STRING,
            sql_query_id: STRING
        >,
        query_tags MAP<STRING, STRING>,
        total_task_duration_ms BIGINT,
        execution_duration_ms BIGINT,
        total_duration_ms BIGINT,
        waiting_at_capacity_duration_ms BIGINT,
        read_rows BIGINT,
        produced_rows BIGINT,
        read_bytes BIGINT,
        written_bytes BIGINT,
        spilled_local_bytes BIGINT
    """,
    "warehouses": """
        warehouse_id STRING,
        workspace_id STRING,
        warehouse_name STRING,
        warehouse_type STRING,
        warehouse_size STRING,
        change_time TIMESTAMP_NTZ,
        delete_time TIMESTAMP_NTZ
    """,
    "workspaces": """
        workspace_id STRING,
        workspace_name STRING
    """,
    "tenant_key_mapping": """
        principal_name STRING,
        principal_type STRING,
        tenant_id STRING,
        tenant_name STRING,
        effective_from DATE,
        effective_to DATE,
        notes STRING
    """,
    "tenant_budgets": """
        budget_id BIGINT,
        tenant_id STRING,
        effective_from DATE,
        effective_to DATE,
        monthly_budget_usd DECIMAL(18, 2),
        discount DECIMAL(5, 4)
    """,
    "mapping_changes": """
        change_id BIGINT,
        principal_name STRING,
        principal_type STRING,
        tenant_id STRING,
        tenant_name STRING,
        effective_from DATE,
        notes STRING
    """,
}
