"""Distributed ranking and top-N selection for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnull,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from costloom.operators.joins import lookup_join
from costloom.params import TopN, top_count
from costloom.sources.shared_folder import materialize_if_large, materialize

SortOrder = Sequence[Column | str]

# Largest N for which top-N rows are selected within each task. A larger N uses a distributed sort.
PER_TASK_LIMIT = 1_000


def with_row_number(
    df: DataFrame, order: SortOrder, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, sorted by ``order``, per group of the non-null ``within`` columns.

    A window function would send each group to a single task. Instead, one distributed sort
    range-partitions the rows evenly regardless of group size, and only the counts per partition
    and group pass through a window.
    """
    position_cols = {
        "_slice": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    # Materialize so that the counts and the rows see the same positions even if tasks are retried.
    sorted_df = materialize(df.orderBy(*within, *order).withColumns(position_cols))

    # IDs are consecutive within a partition, so adding an offset converts them to row numbers.
    partition_stats = sorted_df.groupBy(*within, "_slice").agg(
        count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_size").over(Window.partitionBy(*within).orderBy("_slice"))
    offsets = partition_stats.select(
        *within, "_slice", (last_row_number - col("_last_id")).alias("_shift")
    )
    joined = lookup_join(
        sorted_df, materialize_if_large(offsets), [*within, "_slice"], "inner"
    )
    return joined.select(*df.columns, (col("_id") + col("_shift")).alias(output_col))


def get_top_n(
    df: DataFrame,
    top_n: TopN,
    order: SortOrder,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return each group's first ``top_n`` rows (or "all"), ranked by :func:`with_row_number`."""
    limit = top_count(top_n)
    if limit is None:
        return with_row_number(df, order, output_col, within)
    if limit > PER_TASK_LIMIT:
        return with_row_number(df, order, output_col, within).filter(
            col(output_col) <= limit
        )
    # Spark pushes either limit down into each task, so the window sees only each task's top rows.
    candidates = df if within else df.orderBy(*order).limit(limit)
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    top_rows = candidates.withColumn(output_col, row_number).filter(
        col(output_col) <= limit
    )
    return materialize_if_large(
        top_rows.withColumn(output_col, col(output_col).cast("bigint"))
    )


def get_top_keys_by_cost(df: DataFrame, key: str, top_n: TopN) -> DataFrame:
    """Return the ``top_n`` values of ``key`` by total ``cost_usd``, with their ``cost_rank``."""
    totals = df.groupBy(key).agg(F.sum("cost_usd").alias("cost_usd"))
    return get_top_n(totals, top_n, [desc("cost_usd"), key], "cost_rank").drop(
        "cost_usd"
    )


def relabel_non_top_keys(df: DataFrame, key: str, top_n: TopN, label: str) -> DataFrame:
    """Replace values of ``key`` outside the ``top_n`` by total cost with ``label``."""
    ranked = lookup_join(df, get_top_keys_by_cost(df, key, top_n), [key])
    relabelled_key = when(isnull("cost_rank"), label).otherwise(col(key))
    return ranked.withColumn(key, relabelled_key).drop("cost_rank")
