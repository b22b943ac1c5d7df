"""Export bill line items, partitioned by tenant so each tenant can receive its own files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from costloom.functions.filters import is_warehouse_usage
from costloom.operators.allocation import (
    compute_hourly_cost,
    is_active_hour,
    orphans,
    with_hour_totals,
    with_shares,
)
from costloom.operators.billing import PAYER_COLUMNS
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import with_cost
from costloom.operators.tenants import get_known_tenants, with_tenant_as_of
from costloom.params import ALL_DATES, DateRange
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large
from costloom.sources.versioned import open_table

WITHHELD = "withheld"


def tenant_cost_export(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Overwrite ``tenant_export``, partitioned by tenant, and return a per-tenant summary.

    A line item is either a finished statement with its share of an active hour, or any other usage
    row. Its tenant comes from the tag, falling back to the principal's mapping on that date. Items
    without a tenant known to the mapping are written to the ``recipient=withheld`` partition and
    reported under a null ``tenant_id``. Each export creates new partition directories under the
    table's ``last_write``.
    """
    tables = MeteringTables(spark, source, dates)
    lines = with_tenant_as_of(
        materialize_if_large(_build_bill_lines(tables)), tables.mapping, "line_date"
    )
    attributed_lines = lines.withColumn(
        "claimed", coalesce("tag_tenant", "mapped_tenant_id")
    )
    tenants = materialize_if_large(get_known_tenants(tables.mapping)).withColumns(
        {"claimed": col("tenant_id"), "recipient": tenant_folder_name(col("tenant_id"))}
    )
    export_lines = lookup_join(attributed_lines, tenants, ["claimed"])
    export_lines = export_lines.drop("claimed", "mapped_tenant_id", *PAYER_COLUMNS)

    export = open_table(spark, target, "tenant_export", "recipient", keyed=True)
    export.replace(export_lines.fillna({"recipient": WITHHELD}))
    return (
        export.read()
        .groupBy("tenant_id")
        .agg(
            count("statement_id").alias("statement_lines"),
            count("usage_record_id").alias("usage_lines"),
            F.min("line_date").alias("first_date"),
            F.max("line_date").alias("last_date"),
            F.sum("list_usd").alias("list_usd"),
        )
    )


def tenant_folder_name(tenant_id: Column) -> Column:
    """Build a filesystem-safe directory name, with a hash of the tenant id to avoid collisions."""
    sanitized_id = regexp_replace(substring(tenant_id, 1, 40), "[^A-Za-z0-9-]", "_")
    digest = substring(sha2(tenant_id, 256), 1, 32)
    return coalesce(
        concat(lit("tenant-"), sanitized_id, lit("-"), digest), lit(WITHHELD)
    )


def _build_bill_lines(tables: MeteringTables) -> DataFrame:
    statements = tables.finished_statements
    hours = with_hour_totals(
        compute_hourly_cost(tables.warehouse_usage, tables.prices), statements
    )
    active_hours = hours.filter(is_active_hour())
    statement_lines = with_shares(statements, hours, only=active_hours).selectExpr(
        "statement_id",
        "query_date AS line_date",
        "'SQL' AS product",
        "cost_usd AS list_usd",
        *PAYER_COLUMNS,
    )
    direct_usage = orphans(tables.warehouse_usage, active_hours).unionByName(
        tables.usage.filter(~is_warehouse_usage())
    )
    usage_lines = with_cost(direct_usage, tables.prices).selectExpr(
        "usage_record_id",
        "usage_date AS line_date",
        "billing_origin_product AS product",
        "double(cost_usd) AS list_usd",
        *PAYER_COLUMNS,
    )
    return statement_lines.unionByName(usage_lines, allowMissingColumns=True)
