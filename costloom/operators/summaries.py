"""Summary statistics for a table or group: percent of total, min/max and exact percentiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    isnotnull,
    shiftright,
    struct,
    when,
)

from costloom.functions.money import percent

# Integers that differ only in this many low-order bits fall into the same histogram bin.
BAND_BITS = 10


def percent_of_total(value_col: str, *partition_cols: str) -> Column:
    """Return each row's percentage of the column total. For summaries with one row per fixed label."""
    return percent(
        col(value_col), F.sum(value_col).over(Window.partitionBy(*partition_cols))
    )


def with_extremes(df: DataFrame, *columns: str) -> DataFrame:
    """Add each column's global ``min_<column>`` and ``max_<column>``. Scans ``df`` twice."""
    min_aggs = [F.min(name).alias(f"min_{name}") for name in columns]
    max_aggs = [F.max(name).alias(f"max_{name}") for name in columns]
    extremes = df.agg(struct(*min_aggs, *max_aggs)).scalar()
    return df.withColumn("_extremes", extremes).select(*df.columns, "_extremes.*")


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Compute interpolated percentiles of an integer column for each non-null key.

    ``percentiles`` maps output column names to fractions. Spark's ``percentile`` holds all of a
    group's distinct values in one task's memory. This instead uses a coarse histogram to find the
    few bins that contain the target ranks, and sorts only those.
    """
    # Filter out all nulls here so both uses of the counts below share one scan and one shuffle.
    binned = df.withColumn("_band", shiftright(value_col, BAND_BITS))
    non_null = binned.filter(reduce(and_, map(isnotnull, [*keys, "_band"])))
    counts = non_null.groupBy(*keys, "_band", value_col).agg(count("*").alias("_count"))

    window = Window.partitionBy(*keys)
    bins = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum("_count").alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(window.orderBy("_band")) - col("_size")
        )
        .withColumn("_total", F.sum("_size").over(window))
    )
    ranks = {
        name: (col("_total") - 1) * fraction for name, fraction in percentiles.items()
    }
    bin_conditions = [
        rank.between(col("_below") - 1, col("_below") + col("_size"))
        for rank in ranks.values()
    ]
    running_count = F.sum("_count").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    return (
        counts.join(bins.filter(reduce(or_, bin_conditions)), [*keys, "_band"])
        .withColumn("_through", col("_below") + running_count)
        .groupBy(*keys, "_total")
        .agg(
            *(
                _interpolate_value(value_col, rank).alias(name)
                for name, rank in ranks.items()
            )
        )
        .drop("_total")
    )


def _interpolate_value(value_col: str, rank: Column) -> Column:
    lower = F.min(when(col("_through") > floor(rank), col(value_col))).cast("double")
    upper = F.min(when(col("_through") > ceil(rank), col(value_col))).cast("double")
    return lower + (upper - lower) * (rank - floor(rank))
