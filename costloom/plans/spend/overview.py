"""Total spend over time and by workspace, including all products and billing corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    regr_slope,
    sequence,
    stddev_samp,
    unix_date,
    when,
    zeroifnull,
)

from costloom.functions.filters import matches_selection
from costloom.functions.money import QUANTITY_TYPE, sum_where
from costloom.functions.times import truncate_to_period
from costloom.operators.pricing import compute_charges, aggregate_cost
from costloom.operators.series import fill_calendar, get_value_range
from costloom.params import ALL, ALL_DATES, DateRange, Grain, Selection
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source


def daily_sku_spend(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Aggregate cost and quantity by day, SKU and unit, and add each day's total cost."""
    tables = MeteringTables(spark, source, dates)
    daily_costs = aggregate_cost(
        tables.usage, tables.prices, "usage_date", "sku_name", "usage_unit"
    )
    day_total = F.sum("cost_usd").over(Window.partitionBy("usage_date"))
    return daily_costs.withColumnRenamed("dbus", "quantity").withColumn(
        "day_total_usd", day_total
    )


def spend_moving_average(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    window_days: int = 7,
) -> DataFrame:
    """Return each SKU's daily cost with a moving average to smooth weekly seasonality.

    The window covers up to ``window_days`` days of history. Days without usage count as 0.
    """
    trailing_window = (
        Window.partitionBy("sku_name")
        .orderBy("usage_date")
        .rowsBetween(1 - window_days, 0)
    )
    day_count = count("*").over(trailing_window)
    return _build_daily_sku_costs(MeteringTables(spark, source, dates)).withColumns(
        {
            "days_averaged": day_count.cast("int"),
            "moving_avg_usd": F.sum("cost_usd").over(trailing_window).cast("double")
            / day_count,
        }
    )


def spend_anomaly_days(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    baseline_days: int = 28,
    min_z_score: float = 3.0,
) -> DataFrame:
    """Detect spikes in each SKU's daily cost relative to a trailing baseline.

    A day is flagged when its z-score exceeds ``min_z_score``. The baseline must cover a full
    ``baseline_days`` preceding days and have non-zero variance.
    """
    baseline_window = (
        Window.partitionBy("sku_name")
        .orderBy("usage_date")
        .rowsBetween(-baseline_days, -1)
    )
    has_full_baseline = count("*").over(baseline_window) == baseline_days
    has_variance = F.min("cost_usd").over(baseline_window) < F.max("cost_usd").over(
        baseline_window
    )
    baseline_stats = {
        "baseline_usd": F.sum("cost_usd").over(baseline_window).cast("double")
        / baseline_days,
        "stddev_usd": when(
            has_full_baseline & has_variance,
            stddev_samp("cost_usd").over(baseline_window),
        ),
    }
    return (
        _build_daily_sku_costs(MeteringTables(spark, source, dates))
        .withColumns(baseline_stats)
        .withColumn("z_score", expr("try_divide(cost_usd - baseline_usd, stddev_usd)"))
        .filter(col("z_score") > min_z_score)
    )


def spend_trend_forecast(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    horizon_days: int = 30,
) -> DataFrame:
    """Forecast each SKU's daily cost using least-squares linear regression.

    The trend is extrapolated ``horizon_days`` days ahead and may be negative. For a forecast that
    accounts for weekday seasonality and prices, see ``spend_forecast_model``.
    """
    epoch_day = unix_date("usage_date")
    cost = col("cost_usd").cast("double")
    trends = (
        _build_daily_sku_costs(MeteringTables(spark, source, dates))
        .groupBy("sku_name")
        .agg(
            zeroifnull(regr_slope(cost, epoch_day)).alias("slope_usd_per_day"),
            avg(cost).alias("mean_usd"),
            avg(epoch_day).alias("middle_day"),
            F.max("usage_date").alias("last_date"),
        )
    )
    forecast_dates = sequence(
        date_add("last_date", 1), date_add("last_date", horizon_days)
    )
    return trends.withColumn("forecast_date", explode(forecast_dates)).selectExpr(
        "sku_name",
        "forecast_date",
        "slope_usd_per_day",
        "mean_usd + slope_usd_per_day * (unix_date(forecast_date) - middle_day) AS forecast_usd",
    )


def workspace_product_cost(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    grain: Grain | None = None,
    workspace_ids: Selection = ALL,
) -> DataFrame:
    """Aggregate cost and DBUs by workspace and product, and add the workspace's name and total.

    Account-level usage is grouped under a null workspace. A missing name falls back to the id.
    If ``grain`` is set, rows and totals are per period, with its start date as ``time_key``.
    """
    tables = MeteringTables(spark, source, dates)
    usage = tables.usage.filter(matches_selection("workspace_id", workspace_ids))
    group_keys = ["workspace_id"]
    if grain:
        usage = usage.withColumn("time_key", truncate_to_period("usage_date", grain))
        group_keys = ["time_key", *group_keys]
    total_dbus = sum_where(col("usage_unit") == "DBU", "usage_quantity").cast(
        QUANTITY_TYPE
    )
    return (
        compute_charges(usage, tables.prices)
        .groupBy(*group_keys, "billing_origin_product")
        .agg(F.sum("cost_usd").alias("cost_usd"), total_dbus.alias("dbus"))
        .join(tables.table("workspaces"), "workspace_id", "left")
        .select(
            *group_keys,
            coalesce("workspace_name", "workspace_id").alias("workspace_name"),
            "billing_origin_product",
            "cost_usd",
            "dbus",
            F.sum("cost_usd")
            .over(Window.partitionBy(*group_keys))
            .alias("workspace_total_usd"),
        )
    )


def _build_daily_sku_costs(tables: MeteringTables) -> DataFrame:
    """Return daily cost per SKU, gap-filled between the overall first and last usage dates."""
    daily_costs = aggregate_cost(
        tables.usage, tables.prices, "sku_name", "usage_date"
    ).drop("dbus")
    return fill_calendar(
        daily_costs,
        ["sku_name"],
        "usage_date",
        get_value_range(tables.usage, "usage_date"),
    )
