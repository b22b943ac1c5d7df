"""Attribution of billing charges to payers.

Active warehouse-hours are prorated across their finished statements (basis QUERY_SHARE) and charged
on the statements' start date. All other usage, including idle hours, is charged to its owner (basis
DIRECT) on its ``usage_date``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from costloom.functions.attribution import principal_unless_tagged
from costloom.functions.filters import is_warehouse_usage, on_days, in_date_range
from costloom.functions.times import truncate_to_period
from costloom.operators.allocation import (
    WAREHOUSE_HOUR_KEY,
    aggregate_hourly_groups,
    is_active_hour,
    orphans,
    with_hour_totals,
    with_shares,
)
from costloom.operators.pricing import aggregate_cost
from costloom.params import DateRange
from costloom.sources.shared_folder import materialize_if_large
from costloom.sources.versioned import collect_distinct_days

PAYER_COLUMNS = ["tag_tenant", "principal"]


def filter_usage_by_month(usage: DataFrame, month: date) -> DataFrame:
    """Filter to usage dated or ending in ``month``, using range predicates that allow pushdown."""
    month_range = DateRange.month_of(month)
    with_end_date = usage.withColumn(
        "end_date", truncate_to_period("usage_end_time", "Day")
    )
    return with_end_date.filter(
        in_date_range("usage_date", month_range)
        | in_date_range("end_date", month_range)
    ).drop("end_date")


def aggregate_billing_inputs(
    usage: DataFrame,
    prices: DataFrame,
    statements: DataFrame,
    *keys: str,
    month: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Aggregate usage cost and statement compute time by payer and warehouse-hour.

    Billing needs only these aggregates, so each input is read once. Usage is also grouped by date
    and ``keys``, and non-warehouse usage has a null hour. If ``month`` is given, only the data
    needed for that month's charges is read.
    """
    usage = filter_usage_by_month(usage, month) if month else usage
    payer_cols = ["tag_tenant", principal_unless_tagged()]
    hour_cols = (
        when(is_warehouse_usage(), col(name)).alias(name) for name in WAREHOUSE_HOUR_KEY
    )
    costs = materialize_if_large(
        aggregate_cost(usage, prices, *hour_cols, "usage_date", *payer_cols, *keys)
    )
    if month:
        days = collect_distinct_days(
            costs.select(truncate_to_period("hour_start", "Day").alias("day")).dropna(),
            "day",
        )
        statements = statements.filter(on_days("start_time", days))
    return costs, aggregate_hourly_groups(statements, *payer_cols)


def compute_daily_charges(
    costs: DataFrame, hourly_groups: DataFrame, *keys: str
) -> DataFrame:
    """Compute ``cost_usd`` per ``day``, payer, ``basis`` and usage key.

    ``costs`` and ``hourly_groups`` come from :func:`aggregate_billing_inputs`.
    """
    warehouse_costs = costs.dropna(subset="hour_start")
    other_costs = costs.filter("hour_start IS NULL")
    hourly_cost = warehouse_costs.groupBy(*WAREHOUSE_HOUR_KEY, *keys).agg(
        F.sum("cost_usd").alias("hour_cost_usd"), F.sum("dbus").alias("hour_dbus")
    )
    hour_totals = with_hour_totals(hourly_cost, hourly_groups)
    shares = with_shares(hourly_groups, hour_totals).filter(is_active_hour())
    direct_costs = orphans(
        warehouse_costs, hour_totals.filter(is_active_hour())
    ).unionByName(other_costs)

    def aggregate_by_day(df: DataFrame, time_col: str, basis: str) -> DataFrame:
        grouped = df.groupBy(
            truncate_to_period(time_col, "Day").alias("day"), *PAYER_COLUMNS, *keys
        )
        return grouped.agg(
            F.sum("cost_usd").alias("cost_usd"), lit(basis).alias("basis")
        )

    daily_shares = aggregate_by_day(shares, "hour_start", "QUERY_SHARE")
    return materialize_if_large(
        daily_shares.unionByName(aggregate_by_day(direct_costs, "usage_date", "DIRECT"))
    )
