"""Allocation of each warehouse-hour's cost to the statements that started in it.

Cost is prorated by each statement's share of the hour's total ``compute_ms``. Hourly totals use an
aggregation and a join instead of a window, so a skewed hour is never processed by a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, greatest, lit

from costloom.functions.filters import is_finished
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import aggregate_cost
from costloom.sources.shared_folder import materialize_if_large, is_small

WAREHOUSE_HOUR_KEY = ["warehouse_id", "hour_start"]


def compute_hourly_cost(warehouse_usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the exact ``hour_cost_usd`` and ``hour_dbus`` of each billed warehouse-hour."""
    hours = aggregate_cost(warehouse_usage, prices, *WAREHOUSE_HOUR_KEY)
    return hours.withColumnsRenamed({"cost_usd": "hour_cost_usd", "dbus": "hour_dbus"})


def get_billed_hours(warehouse_usage: DataFrame) -> DataFrame:
    """Return the distinct warehouse-hours with any usage, regardless of quantity or price."""
    return warehouse_usage.select(WAREHOUSE_HOUR_KEY).distinct()


def aggregate_hourly_groups(
    statements: DataFrame, *keys: Column | str, **measures: Column
) -> DataFrame:
    """Aggregate statement count, ``compute_ms`` and ``measures`` by warehouse-hour and ``keys``.

    A group's share is the sum of its statements' shares, so reports without statement-level detail
    can allocate to these rows. The statements are then read once and never shuffled.
    """
    measures = {"statements": count("*"), "compute_ms": F.sum("compute_ms")} | measures
    return materialize_if_large(_aggregate_by_hour(statements, *keys, **measures))


def with_hour_totals(
    hours: DataFrame, rows: DataFrame, **measures: Column
) -> DataFrame:
    """Full outer join the hourly totals of ``rows`` to the output of :func:`compute_hourly_cost`.

    The totals are ``total_compute_ms_in_hour``, ``rows_in_hour`` and any additional ``measures``.
    """
    measures |= {
        "total_compute_ms_in_hour": F.sum("compute_ms"),
        "rows_in_hour": count("*"),
    }
    # Aggregation leaves both sides partitioned by the join key, so the join needs no shuffle.
    return materialize_if_large(
        hours.join(_aggregate_by_hour(rows, **measures), WAREHOUSE_HOUR_KEY, "full")
    )


def is_active_hour() -> Column:
    """Return whether an hour is billed and has positive compute time to allocate its cost by."""
    return expr(
        "hour_cost_usd IS NOT NULL AND coalesce(total_compute_ms_in_hour > 0, false)"
    )


def with_shares(
    rows: DataFrame, hours: DataFrame, how: str = "inner", only: DataFrame | None = None
) -> DataFrame:
    """Add ``cost_usd`` and ``dbus``, prorated from each row's hour by ``compute_ms``.

    ``hours`` comes from :func:`with_hour_totals`. Shares are 0 unless the hour is active. Rows in
    unbilled hours are dropped, or kept with a share of 0 if ``how`` is "left". The same applies to
    hours outside ``only``, an optional subset of ``hours``.
    """
    amount_cols = {"cost_usd": "hour_cost_usd", "dbus": "hour_dbus"}
    allocatable_hours = (
        (hours if only is None else only)
        .filter("hour_cost_usd IS NOT NULL AND total_compute_ms_in_hour IS NOT NULL")
        .withColumns(
            {
                name: col(source_col).cast("double")
                for name, source_col in amount_cols.items()
            }
        )
    )
    key_counts = hours.withColumnRenamed("rows_in_hour", "count")
    # Salt on the start time, which is read anyway and preserves pushdown of the caller's filters.
    salt_cols = ["start_time"] if "start_time" in rows.columns else None
    joined_df = lookup_join(
        rows,
        allocatable_hours,
        WAREHOUSE_HOUR_KEY,
        how,
        key_counts=key_counts,
        spread_by=salt_cols,
    )
    return joined_df.withColumns(
        {name: _prorate(name, "compute_ms") for name in amount_cols}
    )


def filter_top_cost_candidate_hours(hours: DataFrame, top_n: int) -> DataFrame:
    """Filter to the hours that may contain one of the ``top_n`` most expensive statements.

    ``hours`` must include its statements' minimum (``lightest``) and maximum (``heaviest``) compute
    time, which determine each hour's highest statement cost. An hour is pruned if ``top_n`` others
    have a higher one. The result is usually small enough to broadcast, which avoids shuffling the
    statements.
    """
    if is_small(hours):
        return hours
    # A refunded hour has a negative cost, so the statement with the least compute time costs most.
    max_cost = greatest(
        _prorate("hour_cost_usd", "lightest"), _prorate("hour_cost_usd", "heaviest")
    )
    candidates = hours.dropna(subset=["hour_cost_usd", "heaviest"]).withColumn(
        "peak_usd", max_cost
    )
    threshold = (
        candidates.orderBy(desc("peak_usd"))
        .limit(top_n)
        .agg(F.min("peak_usd"))
        .scalar()
    )
    return materialize_if_large(candidates.filter(col("peak_usd") >= threshold))


def allocate_hourly_cost(
    rows: DataFrame, hours: DataFrame, how: str = "inner"
) -> DataFrame:
    """Allocate the costs from :func:`compute_hourly_cost` to ``rows``.

    ``rows`` can be individual statements or the output of :func:`aggregate_hourly_groups`.
    """
    return with_shares(rows, with_hour_totals(hours, rows), how)


def build_hourly_ledger(hours: DataFrame, statements: DataFrame) -> DataFrame:
    """Return counts for each warehouse-hour in ``hours`` (``is_billed``) or ``statements``."""
    measures = {
        "statements": count("*"),
        "finished": count_if(is_finished()),
        "queued": count_if(col("queue_ms") > 0),
        "spilled": count_if(col("spilled_local_bytes") > 0),
        "compute_ms": F.sum("compute_ms"),
    }
    billed_hours = hours.withColumn("is_billed", lit(True))
    ledger = billed_hours.join(
        _aggregate_by_hour(statements, **measures), WAREHOUSE_HOUR_KEY, "full"
    )
    return ledger.fillna({"is_billed": False} | dict.fromkeys(measures, 0))


def orphans(rows: DataFrame, hours: DataFrame) -> DataFrame:
    """Return the rows with no matching warehouse-hour in ``hours``, which are allocated no cost."""
    return lookup_join(
        rows, hours.select(WAREHOUSE_HOUR_KEY), WAREHOUSE_HOUR_KEY, "left_anti"
    )


def _prorate(amount_col: str, weight_col: str) -> Column:
    # Adding 0 normalises the -0.0 of a zero-weight row in a refunded hour to 0.0.
    share = f"double({amount_col}) * ({weight_col} / total_compute_ms_in_hour) + 0D"
    return expr(f"if(total_compute_ms_in_hour > 0, {share}, 0D)")


def _aggregate_by_hour(
    rows: DataFrame, /, *keys: Column | str, **measures: Column
) -> DataFrame:
    agg_exprs = (measure.alias(name) for name, measure in measures.items())
    return rows.groupBy(*WAREHOUSE_HOUR_KEY, *keys).agg(*agg_exprs)
