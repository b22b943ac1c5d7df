"""Warehouse utilization and idle cost reports."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    when,
    zeroifnull,
)

from costloom.functions.times import HOUR, MINUTE, elapsed, interval
from costloom.operators.allocation import (
    get_billed_hours,
    build_hourly_ledger,
    compute_hourly_cost,
)
from costloom.operators.intervals import (
    compute_daily_peak_concurrency,
    merge_sessions,
    statements_to_sessions,
)
from costloom.operators.pricing import aggregate_cost
from costloom.operators.summaries import compute_exact_percentiles
from costloom.operators.warehouses import with_latest_state
from costloom.params import ALL, ALL_DATES, DateRange, Selection
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large


def warehouse_query_stats(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Report warehouse cost, failures, cache hits, queueing, spill and exact p50/p95 latency."""
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    statements = tables.warehouse_statements
    metrics = {
        "statements": count("*"),
        "failed": count_if(col("execution_status") == "FAILED"),
        "cache_hits": count_if("from_result_cache"),
        "queue_ms": F.sum("queue_ms"),
        "spilled_bytes": F.sum("spilled_local_bytes"),
    }
    activity = statements.groupBy("warehouse_id").agg(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    percentiles = {"p50_ms": 0.5, "p95_ms": 0.95}
    latency = compute_exact_percentiles(
        statements, ["warehouse_id"], "total_duration_ms", percentiles
    )
    metric_columns = [zeroifnull(name).alias(name) for name in ("cost_usd", *metrics)]
    return (
        aggregate_cost(tables.warehouse_usage, tables.prices, "warehouse_id")
        .join(activity.join(latency, "warehouse_id", "left"), "warehouse_id", "full")
        .select("warehouse_id", *metric_columns, *percentiles)
    )


def warehouse_sizing_flags(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
    max_queued_share: float = 0.10,
    max_spilled_share: float = 0.05,
    max_idle_share: float = 0.30,
) -> DataFrame:
    """Flag each billed warehouse as UPSIZE, DOWNSIZE or OK.

    A warehouse is undersized if the share of statements that queue or spill to disk exceeds the
    respective threshold. Otherwise, it is oversized if the share of billed hours without a
    finished statement exceeds ``max_idle_share``.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    count_columns = ["statements", "queued", "spilled"]
    totals = (
        build_hourly_ledger(
            get_billed_hours(tables.warehouse_usage), tables.warehouse_statements
        )
        .groupBy("warehouse_id")
        .agg(
            count_if("is_billed").alias("billed_hours"),
            count_if(_is_idle()).alias("idle_hours"),
            *(F.sum(name).alias(name) for name in count_columns),
        )
        .filter("billed_hours > 0")
    )
    sizing_flag = (
        when(_exceeds_share("queued", max_queued_share, "statements"), "UPSIZE")
        .when(_exceeds_share("spilled", max_spilled_share, "statements"), "UPSIZE")
        .when(_exceeds_share("idle_hours", max_idle_share, "billed_hours"), "DOWNSIZE")
        .otherwise("OK")
        .alias("sizing_flag")
    )
    return with_latest_state(
        materialize_if_large(totals), tables.warehouses, ["warehouse_id"]
    ).select(
        "warehouse_id",
        "warehouse_size",
        "billed_hours",
        "idle_hours",
        *count_columns,
        sizing_flag,
    )


def warehouse_hour_ledger(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Return billing and statement metrics for every warehouse-hour that has either.

    An hour is ACTIVE if it was billed and a finished statement started in it, IDLE if it was
    billed with no such statement, and UNBILLED otherwise.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    hourly_costs = compute_hourly_cost(tables.warehouse_usage, tables.prices)
    state = (
        when(_is_idle(), "IDLE").when(col("is_billed"), "ACTIVE").otherwise("UNBILLED")
    )
    return build_hourly_ledger(hourly_costs, tables.warehouse_statements).select(
        "warehouse_id",
        "hour_start",
        col("hour_cost_usd").alias("cost_usd"),
        col("hour_dbus").alias("dbus"),
        "statements",
        "finished",
        "compute_ms",
        state.alias("state"),
    )


def warehouse_idle_runs(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Find runs of consecutive idle hours and their cost. Long runs suggest auto-stop is off."""
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    hourly_costs = compute_hourly_cost(tables.warehouse_usage, tables.prices)
    # Gaps and islands: the hour minus the row number is constant across consecutive hours.
    row_number = F.row_number().over(
        Window.partitionBy("warehouse_id").orderBy("hour_start")
    )
    return (
        build_hourly_ledger(hourly_costs, tables.finished_statements)
        .filter(_is_idle())
        .withColumn("run", col("hour_start") - interval(HOUR) * row_number)
        .groupBy("warehouse_id", "run")
        .agg(
            F.min("hour_start").alias("first_hour"),
            F.max("hour_start").alias("last_hour"),
            count("*").alias("idle_hours"),
            F.sum("hour_cost_usd").alias("idle_usd"),
        )
        .drop("run")
    )


def warehouse_peak_concurrency(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Compute each warehouse's daily peak statement concurrency and when it occurred, for sizing.

    Statements without a positive duration are excluded.
    """
    statements = MeteringTables(
        spark, source, dates, warehouse_ids
    ).warehouse_statements
    valid_statements = statements.filter("end_time > start_time")
    return compute_daily_peak_concurrency(
        valid_statements, ["warehouse_id"], "start_time", "end_time"
    ).withColumnsRenamed(
        {"day": "query_date", "started": "statements", "peak": "peak_concurrency"}
    )


def auto_stop_comparison(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
    timeout_minutes: Sequence[int] = (5, 10, 30, 60),
) -> DataFrame:
    """Estimate each billed warehouse's uptime and cost under several auto-stop timeouts.

    After a statement, a warehouse keeps running until the next one or until it times out. A shorter
    timeout means fewer ``running_hours`` but more cold ``starts``. Hours are priced at the
    warehouse's average cost per billed hour, and ``saving_usd`` is ``billed_usd`` minus that
    estimate. A warehouse without statements would never start, so its full billed cost is saved.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    timeouts = sorted(set(timeout_minutes))
    statement_sessions = statements_to_sessions(tables.warehouse_statements)
    sessions = merge_sessions(
        statement_sessions, ["warehouse_id"], timeouts[0] * MINUTE
    )

    start = col("session_start")
    end = col("session_end")
    next_start = lead(start).over(Window.partitionBy("warehouse_id").orderBy(start))
    duration_columns = {
        "busy": elapsed(start, end, MINUTE),
        "pause": elapsed(end, next_start, MINUTE),
    }
    billed_totals = (
        compute_hourly_cost(tables.warehouse_usage, tables.prices)
        .groupBy("warehouse_id")
        .agg(
            F.sum("hour_cost_usd").alias("billed_usd"), count("*").alias("billed_hours")
        )
    )
    keys = ["warehouse_id", "timeout_minutes"]
    exploded_timeouts = explode(lit(timeouts))
    return (
        sessions.withColumns(duration_columns)
        .withColumn("timeout_minutes", exploded_timeouts)
        .groupBy(keys)
        .agg(
            expr("1 + count_if(pause > timeout_minutes) AS starts"),
            expr("sum(busy + least(pause, timeout_minutes)) / 60 AS running_hours"),
        )
        .join(
            billed_totals.withColumn("timeout_minutes", exploded_timeouts),
            keys,
            "right",
        )
        .fillna(0, ["starts", "running_hours"])
        .withColumn(
            "estimated_usd", expr("running_hours * double(billed_usd) / billed_hours")
        )
        .withColumn("saving_usd", col("billed_usd") - col("estimated_usd"))
        .drop("billed_hours")
    )


def _is_idle() -> Column:
    return expr("is_billed AND finished = 0")


def _exceeds_share(count_column: str, threshold: float, total_column: str) -> Column:
    """Check if a share exceeds ``threshold``, using decimals to avoid float error at equality."""
    return col(count_column) > col(total_column) * lit(Decimal(str(threshold)))
