"""Effective-dated rows, valid over ``[valid_from, valid_to)``. A null end means open-ended."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_sub,
    explode,
    expr,
    greatest,
    lead,
    least,
    sequence,
    trunc,
)

from costloom.operators.joins import lookup_join


def flatten_periods(
    periods: DataFrame, keys: Sequence[str], *aggs: Column
) -> DataFrame:
    """Flatten each key's possibly overlapping periods into a non-overlapping timeline.

    The timeline is split at every period boundary, and ``aggs`` are computed over the periods that
    cover each segment. This resolves overlaps once, on the small side of :func:`join_timeline`.
    Both steps scan all of a key's segments, so apply :func:`split_by_month` to long histories first.
    """
    boundaries = periods.select(
        *keys, explode(array("valid_from", "valid_to")).alias("_cut")
    )
    window = Window.partitionBy(*keys).orderBy("_cut")
    # Repartition by key so the distinct, the window and the final aggregation share one shuffle.
    segments = boundaries.filter("_cut IS NOT NULL").repartition(*keys).distinct()
    segments = segments.withColumn("_next_cut", lead("_cut").over(window))
    return (
        lookup_join(segments, periods, keys, "inner", where=_is_valid_at("_cut"))
        .groupBy(*keys, "_cut", "_next_cut")
        .agg(*aggs)
        .withColumnsRenamed({"_cut": "valid_from", "_next_cut": "valid_to"})
    )


def split_by_month(periods: DataFrame, bounds: Column) -> DataFrame:
    """Split each date period into one row per ``_month`` it overlaps within ``bounds``."""
    first_day = greatest("valid_from", bounds["first"])
    last_day = least(date_sub("valid_to", 1), bounds["last"])
    months = sequence(trunc("_first", "Month"), "_last", expr("INTERVAL 1 MONTH"))
    clamped_to_month = {
        "valid_from": greatest("valid_from", "_month"),
        "valid_to": least("valid_to", add_months("_month", 1)),
    }
    return (
        periods.withColumns({"_first": first_day, "_last": last_day})
        .filter(bounds["last"].isNotNull() & (col("_first") <= col("_last")))
        .withColumn("_month", explode(months))
        .withColumns(clamped_to_month)
        .drop("_first", "_last")
    )


def join_timeline(
    facts: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time: str,
    **join_options: Any,
) -> DataFrame:
    """Point-in-time join each fact row to the values valid at ``time``, or nulls if unmatched.

    No rows are dropped or duplicated. ``join_options`` are passed to :func:`lookup_join`.
    """
    joined = lookup_join(
        facts, timeline, keys, where=_is_valid_at(time), **join_options
    )
    return joined.drop("valid_from", "valid_to")


def _is_valid_at(time: str) -> Column:
    return expr(f"valid_from <= {time} AND (valid_to IS NULL OR {time} < valid_to)")
