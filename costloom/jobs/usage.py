"""Load incoming usage records into deduplicated tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    lit,
    map_entries,
    row_number,
    sort_array,
    when,
)

from costloom.functions.money import total_quantity
from costloom.operators.joins import split_by_hot_keys
from costloom.operators.pricing import PRICING_COLUMNS, with_single_price
from costloom.params import ALL_DATES, DateRange
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source, read_table
from costloom.sources.shared_folder import new_folder
from costloom.sources.versioned import VersionedTable, open_table


def usage_ingest(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Deduplicate and merge incoming usage into ``usage_accepted`` and ``usage_quarantine``.

    A record is quarantined if it ends before it starts (BAD_INTERVAL), its usage date differs from
    its start date (BAD_DATE) or its quantity has the wrong sign for its type (BAD_SIGN). Previously
    ingested records are retained. Returns a summary of both tables by day and status.
    """
    target = target or new_folder(spark)
    accepted = open_table(spark, target, "usage_accepted", "usage_date")
    quarantine = open_table(spark, target, "usage_quarantine")

    incoming = read_table(spark, source, "billing_usage", verify=True)
    validated = incoming.withColumn("status", _validation_status())
    _merge_records(accepted, validated.filter("status = 'ACCEPTED'"))
    _merge_records(quarantine, validated.filter("status != 'ACCEPTED'"))

    return (
        accepted.read()
        .unionByName(quarantine.read())
        .groupBy("usage_date", "status")
        .agg(
            count("*").alias("records"),
            F.sum(col("deliveries") - 1).alias("repeats_dropped"),
            total_quantity().alias("quantity"),
        )
    )


def priced_usage_ledger(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    dates: DateRange = ALL_DATES,
) -> DataFrame:
    """Write and return ``usage_ledger``, with one row and one price per usage record.

    Unlike the reports, which match the bill, the ledger drops duplicates and applies only the new
    price to a record that ends at a price change. Each run overwrites the partitions in ``dates``.
    """
    tables = MeteringTables(spark, source, dates)
    columns = ["usage_record_id", "usage_date", "sku_name", "usage_quantity"]
    records = tables.usage.select(
        "usage_record_id", "usage_date", *PRICING_COLUMNS
    ).distinct()
    priced = with_single_price(records, tables.prices)

    ledger = open_table(spark, target, "usage_ledger", "usage_date")
    ledger.replace_days(
        priced.select(*columns, "price_start_time", "unit_price", "cost_usd"), dates
    )
    return ledger.read()


def _merge_records(table: VersionedTable, incoming: DataFrame) -> None:
    """Upsert each record with its ``deliveries`` count. Redeliveries are exact duplicates."""
    rows = incoming.withColumn("deliveries", lit(None).cast("bigint"))
    if not table.partition_by:
        table.merge(rows, _deduplicate_records)
        return
    # Pre-aggregate hot keys before the shuffle so that their duplicates do not overload one task.
    hot_rows, other_rows = split_by_hot_keys(rows, ["usage_record_id"])
    table.merge(
        other_rows.unionByName(_deduplicate_records(hot_rows)),
        _deduplicate_records_by_day,
        key="usage_record_id",
    )


def _deduplicate_records(rows: DataFrame) -> DataFrame:
    """Deduplicate records, counting each row with null ``deliveries`` as one new delivery."""
    # Take the larger of the new and stored counts so that reloading the same input is idempotent.
    deliveries = expr(
        "greatest(count_if(deliveries IS NULL), max(deliveries)) AS deliveries"
    )
    return rows.groupBy(rows.drop("deliveries").columns).agg(deliveries)


def _deduplicate_records_by_day(rows: DataFrame) -> DataFrame:
    """Deduplicate like :func:`_deduplicate_records`, reusing the sort by day that the write needs.

    On already shuffled rows, an aggregation would need two hash tables in addition to that sort.
    """
    sort_keys = ["usage_date", "usage_record_id"]
    tags = sort_array(map_entries("custom_tags"))
    dedup_keys = [
        *sort_keys,
        *rows.drop(*sort_keys, "custom_tags", "deliveries").columns,
        tags,
    ]
    window = Window.partitionBy(dedup_keys).orderBy("deliveries")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_deliveries = count_if(isnull("deliveries")).over(full_window)
    deliveries = greatest(new_deliveries, F.max("deliveries").over(full_window))
    ranked = rows.withColumns(
        {"_copy": row_number().over(window), "deliveries": deliveries}
    )
    return ranked.filter("_copy = 1").drop("_copy")


def _validation_status() -> Column:
    has_wrong_sign = (
        "if(record_type = 'RETRACTION', usage_quantity > 0, usage_quantity < 0)"
    )
    return (
        when(col("usage_end_time") < col("usage_start_time"), "BAD_INTERVAL")
        .when(col("usage_date") != col("usage_start_time").cast("date"), "BAD_DATE")
        .when(expr(has_wrong_sign), "BAD_SIGN")
        .otherwise("ACCEPTED")
    )
