"""Approximate monitoring metrics computed from mergeable sketches.

Each task aggregates its rows into bounded-size sketches, so these reports need one pass and no
sort, regardless of history length. The accompanying counts, means and maxima are exact.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from costloom.functions.times import truncate_to_period, explode_periods
from costloom.params import ALL_DATES, DateRange
from costloom.plans.statements.costs import statement_costs
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000

# HyperLogLog distinct counts use 2 ** 13 registers, for a standard error of about 1.2%.
REGISTER_BITS = 13

# Number of intermediate groups that table-wide sketches are merged into before the final merge.
MERGE_GROUPS = 64


def approx_warehouse_latency(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Estimate median and tail latency per warehouse and week to identify slowdowns."""
    return (
        MeteringTables(spark, source, dates)
        .warehouse_statements.filter("total_duration_ms IS NOT NULL")
        .groupBy("warehouse_id", truncate_to_period("query_date", "Week").alias("week"))
        .agg(
            count("*").alias("statements"),
            F.max("total_duration_ms").alias("max_ms"),
            *_approx_percentiles(
                "total_duration_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
            ),
        )
    )


def approx_tenant_query_cost(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    stored_costs: str | None = None,
) -> DataFrame:
    """Return mean, approximate median and p95 statement cost per tenant for per-query pricing."""
    return (
        statement_costs(MeteringTables(spark, source, dates), stored_costs)
        .groupBy("tenant_key")
        .agg(
            count("*").alias("statements"),
            avg("cost_usd").alias("avg_usd"),
            *_approx_percentiles("cost_usd", {"p50_usd": 0.5, "p95_usd": 0.95}),
        )
    )


def approx_active_principals(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Estimate distinct active principals and tenants in each workspace per day, week and month.

    Weeks and months are unions of the daily sketches, so the statements are read only once.
    """
    daily_sketches = (
        MeteringTables(spark, source, dates)
        .statements.groupBy("workspace_id", "query_date")
        .agg(
            count("*").alias("statements"),
            _distinct_sketch("principal").alias("principals"),
            _distinct_sketch("tag_tenant").alias("tenants"),
        )
    )
    return (
        daily_sketches.select(
            "*", explode_periods("query_date", ["Day", "Week", "Month"])
        )
        .groupBy("grain", "time_key", "workspace_id")
        .agg(
            F.sum("statements").alias("statements"),
            hll_sketch_estimate(hll_union_agg("principals")).alias("principals"),
            hll_sketch_estimate(hll_union_agg("tenants")).alias("tenants"),
        )
    )


def approx_busiest_sources(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    min_share: float = 0.001,
) -> DataFrame:
    """Find the jobs, dashboards and other objects that issue at least ``min_share`` of statements.

    Statements without a source object are excluded. Counts are never underestimated, so there are
    no false negatives. Overestimation is less than a third of ``min_share`` of all statements.
    """
    max_items_tracked = math.ceil(10 / min_share)
    item_expr = "concat(query_source_type, ':', query_source_id)"
    return (
        MeteringTables(spark, source, dates)
        .statements.filter("query_source_id IS NOT NULL")
        .selectExpr(f"{item_expr} AS item")
        .groupBy(spark_partition_id() % MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_items_tracked})").alias("sketch"),
            count("*").alias("statements"),
        )
        # Group by a constant so that empty input yields no rows instead of a null sketch.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
            F.sum("statements").alias("total_statements"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_items_tracked}))",
            "total_statements",
        )
        .filter(col("count") / col("total_statements") >= min_share)
        .selectExpr(
            "split(item, ':', 2)[0] AS query_source_type",
            "split(item, ':', 2)[1] AS query_source_id",
            "count AS estimated_statements",
            "total_statements",
        )
    )


def _approx_percentiles(column: str, percentiles: Mapping[str, float]) -> list[Column]:
    """Estimate multiple percentiles from a single sketch so the results are monotonic."""
    estimates = percentile_approx(
        column, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(percentiles)]


def _distinct_sketch(column: str) -> Column:
    # The HLL sketch ignores empty strings as well as nulls. Add a suffix so empty strings count.
    return hll_sketch_agg(concat(column, lit(".")), REGISTER_BITS)
