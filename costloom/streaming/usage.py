"""Tables maintained incrementally from the billing usage stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, datediff

from costloom.functions.attribution import (
    resolve_owner,
    owner_resolution_method,
    principal_unless_tagged,
)
from costloom.functions.filters import is_warehouse_usage
from costloom.functions.money import total_quantity
from costloom.functions.times import truncate_to_period
from costloom.operators.allocation import WAREHOUSE_HOUR_KEY, compute_hourly_cost
from costloom.operators.pricing import PRICING_COLUMNS, with_cost
from costloom.operators.tenants import with_current_tenant
from costloom.sources.metering import MeteringTables, flatten_usage
from costloom.sources.readers import Source, read_stream
from costloom.sources.versioned import collect_distinct_days, open_table
from costloom.streaming.revisions import MAX_WRITES_PER_DAY
from costloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

# Warehouse-hour tables are partitioned by day, so the key includes the partition column.
HOUR_KEY = [*WAREHOUSE_HOUR_KEY, "day"]


def stream_usage_dedup(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append deduplicated usage records to ``usage_records`` and return late-arrival statistics.

    A redelivered record is an exact duplicate with the original ``ingestion_date``, so only that
    partition is checked for existing ids, regardless of its age. A record is late if it was
    ingested more than one day after its ``usage_date``.
    """
    table = open_table(spark, target, "usage_records", "ingestion_date")

    def append_new_records(batch_df: DataFrame, batch_id: int) -> None:
        # Grouping by all columns uses a hash aggregate, whereas dropDuplicates by id would sort.
        records_df = batch_df.groupBy(batch_df.columns).count().drop("count")
        if days_to_compact := table.days_with_writes_over(MAX_WRITES_PER_DAY):
            table.replace_days(table.read(days_to_compact), days_to_compact)
        if table.exists:
            existing_df = table.read(collect_distinct_days(batch_df, "ingestion_date"))
            records_df = records_df.join(existing_df, "usage_record_id", "left_anti")
        table.append(records_df, batch_id=batch_id)

    usage_df = read_stream(spark, source, "billing_usage", pace.files_per_batch)
    return (
        run_stream(table, usage_df, append_new_records, pace)
        .groupBy("ingestion_date", "billing_origin_product")
        .agg(
            count("*").alias("records"),
            total_quantity().alias("quantity"),
            F.min("usage_date").alias("earliest_usage_date"),
            count_if(datediff("ingestion_date", "usage_date") > 1).alias(
                "late_records"
            ),
        )
    )


def stream_warehouse_hour_cost(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly cost in ``warehouse_hours``. Late records and corrections update their hour."""
    table = open_table(spark, target, "warehouse_hours", "day")

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        hourly_df = compute_hourly_cost(batch_df, MeteringTables(spark, source).prices)
        hourly_df = hourly_df.withColumn("day", truncate_to_period("hour_start", "Day"))
        table.merge(hourly_df, partial(add_up, keys=HOUR_KEY), batch_id=batch_id)

    hourly_df = run_stream(
        table, read_warehouse_usage_stream(spark, source, pace), merge_batch, pace
    )
    return hourly_df.drop("day").withColumnRenamed("hour_start", "usage_hour")


def stream_tenant_daily_cost(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    report_date: date | None = None,
) -> DataFrame:
    """Maintain daily cost per tenant and resolution method in ``tenant_days``.

    Prices and the tenant mapping are reloaded for each micro-batch and apply to that batch only.
    """
    table = open_table(spark, target, "tenant_days", "usage_date")
    keys = ["usage_date", "tenant_key", "resolution_method"]

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        tables = MeteringTables(spark, source)
        daily_df = (
            with_cost(batch_df, tables.prices)
            .groupBy("usage_date", "tag_tenant", "principal")
            .agg(count("*").alias("usage_rows"), F.sum("cost_usd").alias("cost_usd"))
        )
        attributed_df = with_current_tenant(
            daily_df, tables.mapping, report_date, batch_df
        ).withColumns(
            {
                "tenant_key": resolve_owner(),
                "resolution_method": owner_resolution_method(),
            }
        )
        updates_df = attributed_df.select(*keys, "usage_rows", "cost_usd")
        days = collect_distinct_days(batch_df, "usage_date")
        table.merge(updates_df, partial(add_up, keys=keys), days, batch_id=batch_id)

    usage_df = flatten_usage(
        read_stream(spark, source, "billing_usage", pace.files_per_batch)
    )
    projected_df = usage_df.select(
        *PRICING_COLUMNS, "usage_date", "tag_tenant", principal_unless_tagged()
    )
    return run_stream(table, projected_df, merge_batch, pace)


def read_warehouse_usage_stream(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    """Read the warehouse usage stream, selecting only the columns needed for hourly cost."""
    usage_df = flatten_usage(
        read_stream(spark, source, "billing_usage", pace.files_per_batch)
    )
    return usage_df.filter(is_warehouse_usage()).select(
        *WAREHOUSE_HOUR_KEY, *PRICING_COLUMNS
    )


def add_up(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in value_columns))
