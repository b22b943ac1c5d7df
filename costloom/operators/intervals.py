"""Time interval operators: sessionization, concurrency counting and hourly splitting.

Rows are pre-aggregated to one per key and short time bucket, so the size of a key's window
partition is bounded by the time range rather than by its row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from costloom.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    elapsed,
    floor_time,
    truncate_to_hour,
    interval,
)
from costloom.operators.joins import split_by_hot_keys


def statements_to_sessions(statements: DataFrame) -> DataFrame:
    """Convert each statement to a session. A null or invalid end time gives zero duration."""
    return statements.selectExpr(
        "warehouse_id",
        "start_time AS session_start",
        "greatest(start_time, end_time) AS session_end",
        "1L AS statements",
        "compute_ms",
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's sessions (``session_start`` to ``session_end``) at most ``gap`` apart.

    All other columns are summed. The result can be merged again with additional sessions.
    """
    if gap <= timedelta(0):
        raise ValueError(f"the gap between sessions must be positive, not {gap}")
    agg_funcs = {"session_start": F.min, "session_end": F.max}
    aggs = [
        agg_funcs.get(name, F.sum)(name).alias(name)
        for name in sessions.columns
        if name not in keys
    ]
    # Intervals that start within one gap of each other always belong to the same session.
    buckets = sessions.groupBy(
        *keys, floor_time("session_start", gap).alias("_step")
    ).agg(*aggs)

    window = Window.partitionBy(*keys).orderBy("_step")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "_opens", col("session_start") > prev_max_end + interval(gap)
        )
        .withColumn("_session", count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*aggs)
        .drop("_session")
    )


def compute_daily_peak_concurrency(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Compute the ``started`` count and ``peak`` concurrency for each key and ``day``.

    Concurrency is measured at interval starts, and ``peak_time`` is when the peak was first
    reached. Intervals are half-open: ``[start_col, end_col)``. A sweep line runs over each hour
    independently, and its result is offset by the concurrency at the start of that hour. Hours too
    large for one task are pre-aggregated by timestamp and swept per minute.
    """
    # An interval within a single hour stays one row holding both ends, so it is shuffled only once.
    is_same_hour = col(start_col).between(truncate_to_hour(end_col), col(end_col))
    deltas = (
        df.withColumn("_until", when(is_same_hour, col(end_col)))
        .select(
            *keys,
            expr(f"stack(2, {start_col}, 1, {end_col}, -1) AS (_time, _change)"),
            "_until",
        )
        .filter("_change > 0 OR _until IS NULL")
        .withColumn("_step", truncate_to_hour("_time"))
    )
    hot_deltas, other_deltas = split_by_hot_keys(deltas, [*keys, "_step"])
    by_hour = _to_boundary_events(other_deltas.repartition(*keys, "_step"), keys)
    by_minute = (
        _to_boundary_events(hot_deltas, keys)
        .groupBy(*keys, "peak_time")
        .agg(F.sum("_change").alias("_change"), F.sum("started").alias("started"))
        .withColumn("_step", floor_time("peak_time", MINUTE))
    )
    buckets = _sweep_events(by_hour, keys).unionByName(_sweep_events(by_minute, keys))

    running_total = F.sum("_change").over(Window.partitionBy(*keys).orderBy("_step"))
    absolute_peaks = buckets.withColumn(
        "peak", col("peak") + running_total - col("_change")
    )
    daily_peaks = _aggregate_peaks(
        absolute_peaks.filter("started > 0"),
        *keys,
        col("_step").cast("date").alias("day"),
    )
    return daily_peaks.drop("_change")


def build_counter_intervals(
    deltas: DataFrame, keys: Sequence[str], counter_cols: Sequence[str]
) -> DataFrame:
    """Return the intervals between each key's events, with counter values and length in ``hours``.

    ``deltas`` holds each counter's increment or decrement at a given ``time``. Running totals are
    computed per hour and offset by the counter values at the start of that hour.
    """
    sums = [F.sum(name).alias(name) for name in counter_cols]
    events = deltas.withColumn("_hour", truncate_to_hour("time"))
    key_window = Window.partitionBy(*keys).orderBy("_hour")
    # Add a row at each hour's first event with the carried-over totals and the time of the next
    # hour's first event.
    carryover = (
        events.groupBy(*keys, "_hour")
        .agg(F.min("time").alias("time"), *sums)
        .withColumns(
            {name: F.sum(name).over(key_window) - col(name) for name in counter_cols}
        )
        .withColumn("_beyond", lead("time").over(key_window))
    )
    hour_window = Window.partitionBy(*keys, "_hour").orderBy("time")
    end_time = coalesce(
        lead("time").over(hour_window), F.max("_beyond").over(hour_window), "time"
    )
    return events.unionByName(carryover, allowMissingColumns=True).select(
        *keys,
        elapsed(col("time"), end_time, HOUR).alias("hours"),
        *(F.sum(name).over(hour_window).alias(name) for name in counter_cols),
    )


def split_by_hour(
    df: DataFrame, start_col: str, end_col: str, bounds: Column
) -> DataFrame:
    """Explode each interval into one row per clock hour (``hour_start``), with its ``fraction``.

    An interval without a positive duration is assigned entirely to its start hour. Every input row
    is preserved and gets an ``hours_touched`` count, but expansion is clamped to ``bounds`` (a
    struct of ``first`` and ``last``), so an outlier end time cannot generate millions of rows.
    """
    start = col(start_col)
    end = col(end_col)
    hour = col("hour_start")
    inclusive_end = greatest(start, end - interval(MICROSECOND))
    extra_hours = when(col("_last") > hour, elapsed(hour, col("_last"), HOUR))
    overlap = greatest(start, hour), least(end, hour + interval(HOUR))
    fraction = elapsed(*overlap, MICROSECOND) / elapsed(start, end, MICROSECOND)
    is_multi_hour = col("hours_touched") > 1
    hours = when(is_multi_hour, sequence("_from", "_to", interval(HOUR))).otherwise(
        array(hour)
    )
    return (
        df.withColumns(
            {"hour_start": truncate_to_hour(start_col), "_last": inclusive_end}
        )
        .withColumn("_last", truncate_to_hour("_last"))
        .withColumn("hours_touched", zeroifnull(extra_hours).cast("bigint") + 1)
        .withColumn("_from", least(greatest(hour, bounds["first"]), "_last"))
        .withColumn("_to", greatest(least("_last", bounds["last"]), "_from"))
        .withColumn("hour_start", explode(hours))
        .withColumn("fraction", when(is_multi_hour, fraction).otherwise(1.0))
        .drop("_last", "_from", "_to")
    )


def _to_boundary_events(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot interval starts and ends into one row per event."""
    stack_expr = (
        "stack(2, _time, _change, _until, nvl2(_until, -1, 0)) AS (peak_time, _change)"
    )
    events = deltas.select(*keys, "_step", expr(stack_expr)).filter("_change != 0")
    return events.withColumn("started", (col("_change") > 0).cast("int"))


def _sweep_events(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each time bucket's net change, start count and peak, from zero initial concurrency."""
    running_total = F.sum("_change").over(
        Window.partitionBy(*keys, "_step").orderBy("peak_time")
    )
    return _aggregate_peaks(
        events.withColumn("peak", when(col("started") > 0, running_total)),
        *keys,
        "_step",
    )


def _aggregate_peaks(df: DataFrame, *keys: Column | str) -> DataFrame:
    sort_key = when(isnotnull("peak"), struct(-col("peak"), "peak_time"))
    return df.groupBy(*keys).agg(
        F.sum("_change").alias("_change"),
        F.sum("started").alias("started"),
        F.max("peak").alias("peak"),
        min_by("peak_time", sort_key).alias("peak_time"),
    )
