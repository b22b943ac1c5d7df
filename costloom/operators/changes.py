"""Change log operators: latest record per key and point-in-time (as-of) joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lit, max_by, struct

from costloom.functions.times import MINUTE, floor_time


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``order``, using partial aggregation before the shuffle."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order))
    return rows.groupBy(*keys).agg(latest_row.alias("_row")).select(*keys, "_row.*")


def as_of_join(
    facts: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fact_time_col: str,
    change_time_col: str,
) -> DataFrame:
    """Left join each fact to the latest change for its key at or before the fact's timestamp.

    Facts and changes are unioned into one sorted timeline, so the work scales with the sum of their
    sizes rather than the product. The timeline is partitioned by key and minute to spread skewed
    keys across tasks. ``facts`` is read twice.
    """
    value_cols = [
        name for name in changes.columns if name not in (*keys, change_time_col)
    ]
    states = changes.distinct().select(
        *keys,
        col(change_time_col).alias(fact_time_col),
        struct(change_time_col, *value_cols).alias("_state"),
    )
    timeline = (
        facts.withColumn("_is_fact", lit(True))
        .unionByName(states, allowMissingColumns=True)
        .withColumn("_minute", floor_time(fact_time_col, MINUTE))
    )

    # Seed each minute with an extra row holding its initial state. Its null timestamp sorts first.
    key_window = Window.partitionBy(*keys).orderBy("_minute")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    initial_states = (
        timeline.groupBy(*keys, "_minute")
        .agg(F.max("_state").alias("_state"))
        .withColumn("_state", F.max("_state").over(preceding_window))
    )
    running_window = Window.partitionBy(*keys, "_minute").orderBy(
        asc_nulls_first(fact_time_col)
    )
    return (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .withColumn("_state", F.max("_state").over(running_window))
        .filter("_is_fact")
        .select(*facts.columns, "_state.*")
    )
