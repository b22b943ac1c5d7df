"""Publish results to the catalog so that other sessions can query them in SQL.

Published tables and views share the catalog's lifetime: they persist with a metastore, and last
only for the application with Spark's built-in catalog.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from costloom.functions.attribution import UNATTRIBUTABLE
from costloom.params import ALL, DateRange, Grain, Selection, resolve_report_date
from costloom.plans.spend.overview import workspace_product_cost
from costloom.plans.statements.costs import PUBLISHED_NAMES, cost_per_query
from costloom.plans.warehouses.load import warehouse_sizing_flags
from costloom.sources.metering import TENANT_TAG
from costloom.sources.readers import Source, read_table, tables_in
from costloom.sources.versioned import VersionedTable, open_table

# Catalog views must be defined in SQL, so this duplicates the logic of ``usage_tenant_resolver``.
_RESOLVER_SQL = f"""
SELECT usage_record_id, workspace_id, usage_date, billing_origin_product, sku_name, usage_quantity,
    usage_unit,
    identity_metadata.run_as AS run_as_principal,
    custom_tags['{TENANT_TAG}'] AS tag_tenant,
    mapping.tenant_id AS mapped_tenant_id,
    mapping.tenant_name AS mapped_tenant_name,
    coalesce(tag_tenant, mapped_tenant_id, run_as_principal, '{UNATTRIBUTABLE}') AS tenant_key,
    coalesce(tag_tenant, mapped_tenant_name, run_as_principal, '{UNATTRIBUTABLE}')
        AS tenant_display_name,
    CASE
        WHEN tag_tenant IS NOT NULL THEN 'TAG'
        WHEN mapped_tenant_id IS NOT NULL THEN 'MAPPING'
        WHEN run_as_principal IS NOT NULL THEN 'FALLBACK_IDENTITY'
        ELSE 'UNATTRIBUTABLE'
    END AS resolution_method
FROM {{usage}}
LEFT JOIN {{mapping}} AS mapping
    ON mapping.principal_name = identity_metadata.run_as
    AND (mapping.effective_to IS NULL OR mapping.effective_to > DATE '{{report_date}}')
"""


def catalog_publish(
    spark: SparkSession,
    source: Source,
    *,
    catalog: str = "spark_catalog",
    schema: str = "chargeback",
    target: str | None = None,
    report_date: date | None = None,
    dates: DateRange | None = None,
    grain: Grain = "Day",
    workspace_ids: Selection = ALL,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Publish the tenant mapping, resolver view, statement costs and two dashboard datasets.

    The tables are ``tenant_key_mapping``, ``cpq_core``, ``workspace_product_cost`` and
    ``warehouse_sizing_flags``. The last three cover ``dates``, by default the 30 days up to the
    report date. The view ``v_tenant_key_resolver`` covers all usage. Files are written to
    ``target``, by default under the schema's location. A rerun switches each table to its new
    files in one step.

    Returns the row count and cost per tenant for the mapping, the view and ``cpq_core``.
    """
    namespace = f"{_quote_identifier(catalog)}.{_quote_identifier(schema)}"
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {namespace}")
    target = target or f"{spark.catalog.getDatabase(namespace).locationUri}/published"
    report_date = resolve_report_date(report_date)
    dates = dates or DateRange.trailing(report_date)

    def publish(name: str, df: DataFrame) -> str:
        _publish_external_table(
            f"{namespace}.{name}", df, open_table(spark, target, name)
        )
        return f"{namespace}.{name}"

    warehouse_args = {"dates": dates, "warehouse_ids": warehouse_ids}
    workspace_args = {"dates": dates, "grain": grain, "workspace_ids": workspace_ids}
    mapping_table = publish(
        "tenant_key_mapping", read_table(spark, source, "tenant_key_mapping")
    )
    publish("cpq_core", cost_per_query(spark, source, **warehouse_args))
    publish(
        "warehouse_sizing_flags",
        warehouse_sizing_flags(spark, source, **warehouse_args),
    )
    publish(
        "workspace_product_cost",
        workspace_product_cost(spark, source, **workspace_args),
    )

    usage_ref = _get_usage_sql_source(spark, source) or publish(
        "usage_snapshot", read_table(spark, source, "billing_usage")
    )
    view_sql = _RESOLVER_SQL.format(
        usage=usage_ref, mapping=mapping_table, report_date=report_date
    )
    spark.sql(f"CREATE OR REPLACE VIEW {namespace}.v_tenant_key_resolver AS {view_sql}")
    return _summarize_published_objects(spark, namespace)


def _publish_external_table(name: str, df: DataFrame, table: VersionedTable) -> None:
    """Write ``df`` and register it as external table ``name``. Registration deletes no data."""
    spark = df.sparkSession
    exists = spark.catalog.tableExists(name)
    if exists and spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(f"{name} is not a published table, and is left as it is")
    table.replace(df)
    if exists and spark.table(name).dtypes == df.dtypes:
        spark.sql(
            f"ALTER TABLE {name} SET LOCATION :files", {"files": table.last_write}
        )
        spark.catalog.refreshTable(name)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.catalog.createTable(
            name, table.last_write, "parquet", table.read().schema
        )


def _get_usage_sql_source(spark: SparkSession, source: Source) -> str | None:
    """Return a SQL reference that lets a view read usage in place, or None if there is none."""
    usage = tables_in(source)["billing_usage"]
    if isinstance(usage, DataFrame):
        return None
    if "/" not in usage:
        return None if spark.catalog.getTable(usage).isTemporary else usage
    is_versioned = (
        not usage.endswith(".parquet") and VersionedTable(spark, usage).exists
    )
    return None if is_versioned else f"parquet.{_quote_identifier(usage)}"


def _summarize_published_objects(spark: SparkSession, namespace: str) -> DataFrame:
    columns_by_object = {
        "tenant_key_mapping": ("tenant_id", "NULL"),
        "v_tenant_key_resolver": ("tenant_key", "NULL"),
        "cpq_core": ("tenant_key", PUBLISHED_NAMES["cost_usd"]),
    }
    object_dfs = (
        spark.table(f"{namespace}.{name}").selectExpr(
            f"'{name}' AS object_name",
            f"{tenant} AS tenant_key",
            f"double({cost}) AS cost_usd",
        )
        for name, (tenant, cost) in columns_by_object.items()
    )
    return (
        reduce(DataFrame.union, object_dfs)
        .groupBy("object_name", "tenant_key")
        .agg(count("*").alias("row_count"), F.sum("cost_usd").alias("cost_usd"))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
