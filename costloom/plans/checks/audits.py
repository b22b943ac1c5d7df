"""Audits that identify the input data behind a failing reconciliation check."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lead,
    map_filter,
    map_values,
    when,
)

from costloom.functions.attribution import normalize_tag
from costloom.functions.money import QUANTITY_TYPE
from costloom.functions.times import HOUR, interval, truncate_to_period
from costloom.operators.allocation import get_billed_hours, build_hourly_ledger
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import PRICE_KEY, with_cost
from costloom.operators.tenants import get_known_tenants
from costloom.params import ALL_DATES, DateRange, Grain
from costloom.sources.metering import TENANT_TAG, MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large


def orphaned_query_causes(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date | None = None,
    grain: Grain = "Day",
) -> DataFrame:
    """Aggregate the count and compute time of statements with no cost by period and ``cause``.

    Covers the same 30 days as ``orphaned_query_check``, and the counts sum to its total.

    NEVER_BILLED: the warehouse has no usage records, so its metering is probably broken.
    BILLED_NEXT_HOUR: the next hour is billed, so the usage probably ended in that hour.
    UNBILLED_HOUR: neither applies, so the usage is missing or arriving late.
    """
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    warehouse_window = Window.partitionBy("warehouse_id")
    billed_hour = when(col("is_billed"), col("hour_start"))
    next_billed_hour = lead(billed_hour).over(warehouse_window.orderBy("hour_start"))
    cause = (
        when(~bool_or("is_billed").over(warehouse_window), "NEVER_BILLED")
        .when(
            next_billed_hour == col("hour_start") + interval(HOUR), "BILLED_NEXT_HOUR"
        )
        .otherwise("UNBILLED_HOUR")
    )
    return (
        build_hourly_ledger(
            get_billed_hours(tables.warehouse_usage), tables.warehouse_statements
        )
        .withColumn("cause", cause)
        .filter("NOT is_billed")
        .groupBy(truncate_to_period("hour_start", grain).alias("time_key"), "cause")
        .agg(
            F.sum("statements").alias("statements"),
            F.sum("compute_ms").alias("compute_ms"),
            count_distinct("warehouse_id").alias("warehouses"),
        )
    )


def tenant_tag_audit(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report invalid tenant tags on usage records and the cost they misattribute.

    The ``finding`` is WRONG_KEY (the tag's key is misspelt, so the usage counts as untagged),
    BLANK, MISSPELT or UNKNOWN_TENANT. ``likely_tenant`` is the matching tenant in the mapping,
    if any, ignoring case and surrounding spaces.
    """
    tables = MeteringTables(spark, source, dates)
    candidate_tags = map_filter(
        "custom_tags", lambda key, _: normalize_tag(key) == TENANT_TAG
    )
    tag = coalesce("tag_tenant", array_min(map_values(candidate_tags)))
    tag_totals = materialize_if_large(
        with_cost(tables.usage, tables.prices)
        .groupBy(tag.alias("tag"), isnull("tag_tenant").alias("is_misfiled"))
        .agg(count("*").alias("usage_rows"), F.sum("cost_usd").alias("cost_usd"))
        .filter("tag IS NOT NULL")
        .withColumn("spelling", normalize_tag("tag"))
    )

    tenants = get_known_tenants(tables.mapping)
    normalized_tenants = tenants.groupBy(
        normalize_tag("tenant_id").alias("spelling")
    ).agg(F.min("tenant_id").alias("likely_tenant"))
    invalid_tags = tag_totals.join(
        tenants, expr("tag = tenant_id AND NOT is_misfiled"), "left_anti"
    )
    finding = (
        when(col("is_misfiled"), "WRONG_KEY")
        .when(col("spelling") == "", "BLANK")
        .when(isnotnull("likely_tenant"), "MISSPELT")
        .otherwise("UNKNOWN_TENANT")
    )
    return lookup_join(
        invalid_tags, normalized_tenants, ["spelling"], sample_from=tag_totals
    ).select("tag", finding.alias("finding"), "likely_tenant", "usage_rows", "cost_usd")


def usage_retraction_audit(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Count total and unmatched retractions per day and SKU.

    A retraction is the negated copy of an earlier record. An unmatched one credits usage that was
    never charged, and may make a warehouse-hour negative. Redelivered records are deduplicated.
    """
    group_keys = ["usage_date", *PRICE_KEY]
    match_keys = [
        "workspace_id",
        "warehouse_id",
        "usage_start_time",
        "usage_end_time",
        "quantity",
    ]
    unmatched_count = expr("greatest(retractions - charges, 0)")
    return (
        MeteringTables(spark, source, dates)
        .usage.withColumn("is_retraction", col("record_type") == "RETRACTION")
        .withColumn(
            "quantity", expr("if(is_retraction, -usage_quantity, usage_quantity)")
        )
        .select("usage_record_id", "is_retraction", *group_keys, *match_keys)
        .distinct()
        .groupBy(*group_keys, *match_keys)
        .agg(
            count_if("is_retraction").alias("retractions"),
            count_if(~col("is_retraction")).alias("charges"),
        )
        .filter("retractions > 0")
        .groupBy(group_keys)
        .agg(
            F.sum("retractions").alias("retractions"),
            F.sum(unmatched_count).alias("unmatched"),
            F.sum(unmatched_count * col("quantity"))
            .cast(QUANTITY_TYPE)
            .alias("unmatched_quantity"),
        )
    )
