"""Gap filling for daily and monthly time series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    row_number,
    sequence,
    struct,
    when,
)


def get_value_range(df: DataFrame, value_col: Column | str) -> Column:
    """Return a scalar subquery yielding a struct of the min (``first``) and max (``last``)."""
    return df.agg(
        struct(F.min(value_col).alias("first"), F.max(value_col).alias("last"))
    ).scalar()


def fill_calendar(
    totals: DataFrame,
    keys: Sequence[str],
    date_col: str,
    bounds: Column,
    step: Literal["DAY", "MONTH"] = "DAY",
) -> DataFrame:
    """Return one row per key and ``step`` within ``bounds``, filling missing dates with zeros.

    ``totals`` must have at most one row per key and ``date_col``, all within ``bounds``. Each row
    is exploded to fill the gap after it, which avoids joining the keys to a calendar table.
    """
    measure_cols = [name for name in totals.columns if name not in (*keys, date_col)]
    step_interval = expr(f"INTERVAL 1 {step}")
    window = Window.partitionBy(*keys).orderBy(date_col)
    fill_range = {
        "_from": when(row_number().over(window) == 1, bounds["first"]).otherwise(
            col(date_col)
        ),
        "_to": coalesce(lead(date_col).over(window) - step_interval, bounds["last"]),
    }
    filled = totals.withColumns(fill_range).withColumn(
        "_day", explode(sequence("_from", "_to", step_interval))
    )
    is_original_row = col("_day") == col(date_col)
    return filled.select(
        *keys,
        col("_day").alias(date_col),
        *(
            when(is_original_row, col(name)).otherwise(0).alias(name)
            for name in measure_cols
        ),
    )
