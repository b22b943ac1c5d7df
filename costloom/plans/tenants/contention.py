"""Queue contention between tenants on a shared warehouse.

A sweep-line algorithm avoids a range join between wait and run intervals. For each running tenant,
it accumulates the wait time that would be attributed to that tenant for a continuously queued
statement. The time attributed for an actual wait is the difference in that cumulative sum between
the wait's start and end. The sweep is partitioned by warehouse and minute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lag,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from costloom.functions.attribution import UNATTRIBUTABLE
from costloom.functions.times import MICROSECOND, MINUTE, to_micros
from costloom.operators.joins import lookup_join
from costloom.operators.series import get_value_range
from costloom.params import ALL, ALL_DATES, DateRange, Selection
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large, materialize

_SLOT_KEY = ["warehouse_id", "minute"]
_SLOT_MICROS = MINUTE // MICROSECOND
_TENANT_PAIR_KEY = ["warehouse_id", "waiting_tenant", "running_tenant"]


def tenant_queue_contention(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Attribute each tenant's warehouse queue time to the tenants running during the wait.

    A statement is queued first and then runs until its end time. Wait time is split equally among
    concurrently running statements, including the tenant's own, or attributed to a null
    ``running_tenant`` if there are none. High values for a tenant pair indicate a noisy neighbour.
    """
    queue_micros = greatest("queue_ms", lit(0)) * 1000
    statements = MeteringTables(
        spark, source, dates, warehouse_ids
    ).warehouse_statements.select(
        "warehouse_id",
        "statement_id",
        coalesce("tenant_key", lit(UNATTRIBUTABLE)).alias("tenant"),
        to_micros("start_time").alias("arrived"),
        (to_micros("start_time") + queue_micros).alias("admitted"),
        to_micros("end_time").alias("ended"),
    )
    timeline = materialize(_build_contention_timeline(statements))
    wait_events = timeline.filter("statement_id IS NOT NULL").withColumnRenamed(
        "tenant", "waiting_tenant"
    )
    run_events = timeline.filter("statement_id IS NULL").withColumnRenamed(
        "tenant", "running_tenant"
    )

    running_tenants = materialize_if_large(
        run_events.select(*_SLOT_KEY, "running_tenant").distinct()
    )
    window = Window.partitionBy(*_SLOT_KEY, "running_tenant").orderBy("time")
    attributed_waits = (
        lookup_join(
            wait_events, running_tenants, _SLOT_KEY, "inner", spread_by=["statement_id"]
        )
        .unionByName(run_events, allowMissingColumns=True)
        .withColumns(_step_columns(window))
        .withColumn("share_step", col("share") - lag("share").over(window))
        .withColumn("owed", _running_total(col("running") * col("share_step"), window))
        .withColumn(
            "met", _running_total(when(col("running") > 0, col("step")), window)
        )
        .filter("statement_id IS NOT NULL")
    )
    unattributed_waits = wait_events.withColumns(
        {"owed": col("vacant"), "met": col("vacant")}
    )
    return (
        attributed_waits.unionByName(unattributed_waits, allowMissingColumns=True)
        .groupBy(*_TENANT_PAIR_KEY, "statement_id")
        .agg(expr("-sum(edge * owed) AS owed"), expr("-sum(edge * met) AS met"))
        .filter("met > 0")
        .groupBy(_TENANT_PAIR_KEY)
        .agg(
            count("*").alias("delayed_statements"),
            (F.sum("owed") / 1000).alias("wait_ms"),
        )
    )


def _build_contention_timeline(statements: DataFrame) -> DataFrame:
    """Build a timeline of wait and run boundary events for warehouse-minutes that contain a wait.

    Run events have a null ``statement_id``. Both ``share`` and ``vacant`` are cumulative within the
    minute: ``share`` is the wait time attributable to one running statement per queued statement,
    and ``vacant`` is the time with no running statements.
    """
    queued_statements = statements.filter("admitted > arrived")
    wait_events = materialize_if_large(
        _to_boundary_events(queued_statements, col("arrived"), col("admitted"))
    )
    # Cap at the end of the last wait so an outlier end time cannot explode into millions of rows.
    capped_end = least(
        "ended", coalesce(get_value_range(wait_events, "time")["last"], "admitted")
    )
    running_statements = statements.filter("ended > admitted").drop("statement_id")
    run_events = _to_boundary_events(running_statements, col("admitted"), capped_end)
    run_events = lookup_join(
        run_events, wait_events.select(_SLOT_KEY).distinct(), _SLOT_KEY, "left_semi"
    )

    window = Window.partitionBy(_SLOT_KEY).orderBy("time")
    return (
        wait_events.unionByName(run_events, allowMissingColumns=True)
        .withColumns(_step_columns(window))
        .withColumn("share", _running_total(try_divide("step", "running"), window))
        .withColumn(
            "vacant", _running_total(when(col("running") == 0, col("step")), window)
        )
        .drop("step", "running")
    )


def _to_boundary_events(statements: DataFrame, start: Column, end: Column) -> DataFrame:
    """Split intervals by minute and emit start (``edge`` = 1) and end (``edge`` = -1) events."""
    first_minute, last_minute = (
        call_function("div", time, lit(_SLOT_MICROS)) for time in (start, end - 1)
    )
    slot_start = col("minute") * _SLOT_MICROS
    bounds = greatest(start, slot_start), least("until", slot_start + _SLOT_MICROS)
    events = stack(lit(2), bounds[0], lit(1), bounds[1], lit(-1)).alias("time", "edge")
    return (
        statements.withColumns({"until": end, "last_minute": last_minute})
        .filter(col("until") > start)
        .withColumn("minute", explode(sequence(first_minute, "last_minute")))
        .select("*", events)
        .drop("arrived", "admitted", "ended", "until", "last_minute")
    )


def _step_columns(window: WindowSpec) -> dict[str, Column]:
    """Return ``step`` (time since the previous event) and ``running`` (concurrency during it)."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        "step": col("time") - lag("time").over(window),
        "running": _running_total(
            when(isnull("statement_id"), col("edge")), preceding_window
        ),
    }


def _running_total(amount: Column, window: WindowSpec) -> Column:
    return coalesce(F.sum(amount).over(window), lit(0))
