"""Daily spend forecasting from usage patterns and the price list."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    dayofweek,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    percentile,
    regr_avgx,
    regr_slope,
    regr_sxx,
    regr_syy,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from costloom.functions.money import sum_or_zero
from costloom.operators.pricing import PRICE_KEY, with_cost, with_price
from costloom.operators.series import fill_calendar, get_value_range
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large, materialize

SERIES_KEY = ["billing_origin_product", *PRICE_KEY]

# Daily values are capped at this percentile of their series, so spikes do not skew the forecast.
SPIKE_PERCENTILE = 0.97

# Each phase's prediction interval is calibrated on at least this many earlier backtests.
N_BACKTESTS = 3

# With fewer backtest days than this, errors are assumed to be normally distributed.
MIN_BACKTEST_DAYS = 10


def spend_forecast_model(
    spark: SparkSession,
    source: Source,
    *,
    horizon_days: int = 14,
    coverage: float = 0.9,
) -> DataFrame:
    """Forecast each product's daily cost, with a prediction interval at the given ``coverage``.

    Quantities are forecast per SKU from the full history, using weekday means plus a trend, and
    then priced as of the forecast date so that price changes are not mistaken for growth. The
    interval width is calibrated against the products' actual cost in earlier backtests.

    The last ``horizon_days`` of the data are held out (phase TEST), forecast from earlier usage
    only and returned with ``actual_usd`` to show how reliable the FUTURE phase is.
    """
    tables = MeteringTables(spark, source)
    daily_usage = materialize_if_large(
        with_cost(tables.usage, tables.prices)
        .groupBy(*SERIES_KEY, col("usage_date").alias("day"))
        .agg(
            F.sum("cost_usd").alias("actual_usd"),
            F.sum("usage_quantity").alias("quantity"),
        )
    )
    quantities = _predict(_fit(_build_forecast_phases(daily_usage, horizon_days)))
    # Look up prices just after noon, because both prices match at the exact time of a change.
    noon = expr("CAST(day AS TIMESTAMP_NTZ) + INTERVAL 12 HOURS 1 MICROSECOND")
    priced = with_price(quantities.withColumn("noon", noon), tables.prices, "noon")

    price = zeroifnull("total_price").cast("double")
    daily_forecasts = materialize(
        priced.groupBy("billing_origin_product", "day", "phase").agg(
            sum_or_zero("actual_usd").alias("actual_usd"),
            F.sum(col("expected") * price).alias("forecast_usd"),
            sqrt(F.sum(col("variance") * price**2)).alias("spread_usd"),
        )
    )
    is_test = col("phase") == 1
    forecast = col("forecast_usd")
    multiplier = when(
        is_test, _interval_multiplier(daily_forecasts.filter("phase > 1"), coverage)
    ).otherwise(_interval_multiplier(daily_forecasts.filter("phase > 0"), coverage))
    margin = multiplier * col("spread_usd")
    return daily_forecasts.filter("phase <= 1").select(
        "billing_origin_product",
        col("day").alias("forecast_date"),
        when(is_test, "TEST").otherwise("FUTURE").alias("phase"),
        when(is_test, col("actual_usd")).alias("actual_usd"),
        forecast,
        greatest(forecast - margin, least(forecast, lit(0.0))).alias("lower_usd"),
        (forecast + margin).alias("upper_usd"),
    )


def _interval_multiplier(backtests: DataFrame, coverage: float) -> Column:
    """Return the number of standard errors needed to reach ``coverage`` on the backtest days."""
    scaled_error = try_divide(
        F.abs(col("actual_usd") - col("forecast_usd")), "spread_usd"
    )
    quantile = when(
        count(scaled_error) >= MIN_BACKTEST_DAYS, percentile(scaled_error, coverage)
    )
    return backtests.agg(
        quantile.otherwise(NormalDist().inv_cdf((1 + coverage) / 2))
    ).scalar()


def _build_forecast_phases(daily_usage: DataFrame, horizon_days: int) -> DataFrame:
    """Replicate each series per phase, split into training history and forecast horizon.

    ``phase`` is the number of horizons held out from the end of the data. ``seen`` is the training
    quantity, and ``ahead`` is the number of days after the training cutoff.
    """
    date_range = get_value_range(daily_usage, "day")
    calendar_range = struct(
        least(
            date_range["first"], date_sub(date_range["last"], horizon_days - 1)
        ).alias("first"),
        date_add(date_range["last"], horizon_days).alias("last"),
    )
    is_history = (col("ahead") <= 0) & (col("day") >= date_range["first"])
    return (
        fill_calendar(daily_usage, SERIES_KEY, "day", calendar_range)
        .withColumn("phase", explode(lit(list(range(N_BACKTESTS + 2)))))
        .withColumn(
            "ahead", datediff("day", date_range["last"]) + col("phase") * horizon_days
        )
        .filter(col("ahead") <= horizon_days)
        .withColumn("seen", when(is_history, col("quantity").cast("double")))
    )


def _fit(phases: DataFrame) -> DataFrame:
    """Fit each series, adding the weekday ``level``, trend regressor (``lever``) and ``slope``.

    Trend and noise both scale with the weekday's ``weight``, so they are smaller on low-usage days.
    """
    series_window = Window.partitionBy(*SERIES_KEY, "phase")
    weekday_window = Window.partitionBy(*SERIES_KEY, "phase", dayofweek("day"))
    spike_cap = percentile("seen", SPIKE_PERCENTILE).over(series_window)
    means = {
        "mean": avg("usual").over(series_window),
        "length": count("usual").over(series_window),
        "weekday_mean": avg("usual").over(weekday_window),
        "weeks": count("usual").over(weekday_window),
        "middle": regr_avgx("usual", "ahead").over(weekday_window),
    }
    regression_stats = {
        "slope": regr_slope("deviation", "lever").over(series_window),
        "lever_squares": regr_sxx("deviation", "lever").over(series_window),
        "deviation_squares": regr_syy("deviation", "lever").over(series_window),
    }
    return (
        phases.withColumn("usual", when(isnotnull("seen"), least("seen", spike_cap)))
        .withColumns(means)
        .withColumn("level", expr("coalesce(weekday_mean, mean, 0)"))
        .withColumn("weight", expr("coalesce(abs(try_divide(level, mean)), 1)"))
        .selectExpr(
            "*", "weight * (ahead - middle) AS lever", "usual - level AS deviation"
        )
        .withColumns(regression_stats)
    )


def _predict(fitted: DataFrame) -> DataFrame:
    """Predict the ``expected`` quantity and error ``variance`` for each day in the horizon.

    The slope is shrunk towards 0 according to its variance. The error variance combines daily
    noise with the uncertainty of the weekday mean and of the slope.
    """
    # Subtract 8 degrees of freedom (seven weekday means and a slope) to avoid understating noise.
    residual_squares = "deviation_squares - zeroifnull(slope * slope * lever_squares)"
    residual_variance = f"greatest({residual_squares}, 0) / greatest(length - 8, 1)"
    shrinkage = "try_divide(slope * slope, slope * slope + slope_variance)"
    return (
        fitted.filter("ahead > 0")
        .withColumn("noise", expr(residual_variance))
        .withColumn("slope_variance", try_divide("noise", "lever_squares"))
        .selectExpr(
            "*",
            f"greatest(level + zeroifnull({shrinkage} * slope * lever), least(level, 0)) AS expected",
            "noise * weight * (1 + 1 / greatest(weeks, 1))"
            " + zeroifnull(slope_variance * lever * lever) AS variance",
        )
    )
