"""Pricing usage with an effective-dated price list.

Usage is charged at the price in effect at its ``usage_end_time``. To match billing, price periods
are inclusive at both ends, so usage that ends exactly at a price change, or within overlapping
periods, is charged at every matching price. Usage with no matching price costs 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, max_by

from costloom.functions.money import cost_at, total_quantity
from costloom.functions.times import MICROSECOND, interval
from costloom.operators.joins import lookup_join
from costloom.operators.periods import flatten_periods, join_timeline

PRICE_KEY = ("sku_name", "usage_unit")
PRICING_COLUMNS = (*PRICE_KEY, "usage_end_time", "usage_quantity")


def compute_charges(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute ``cost_usd`` per usage row and matching price. Unmatched usage rows appear once."""
    is_effective = expr(
        "usage_end_time >= price_start_time"
        " AND (price_end_time IS NULL OR usage_end_time <= price_end_time)"
    )
    priced = lookup_join(usage, prices, PRICE_KEY, where=is_effective)
    return priced.withColumn("cost_usd", cost_at("unit_price"))


def aggregate_cost(
    usage: DataFrame, prices: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate the exact ``cost_usd`` and charged quantity (``dbus``) by ``keys``."""
    aggs = F.sum("cost_usd").alias("cost_usd"), total_quantity().alias("dbus")
    return compute_charges(usage, prices).groupBy(*keys).agg(*aggs)


def with_price(df: DataFrame, prices: DataFrame, time_col: str) -> DataFrame:
    """Add a summary of the prices in effect for each row's SKU and unit at ``time_col``.

    ``price_count`` is the number of matching prices (null if none), ``total_price`` is their sum
    and ``unit_price`` is the one with the latest start time. Rows are not duplicated.
    """
    timeline = _build_price_timeline(
        prices, col("price_end_time") + interval(MICROSECOND)
    )
    return join_timeline(df, timeline, PRICE_KEY, time_col)


def with_cost(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``cost_usd``, the sum of each row's :func:`compute_charges`, without duplicating rows."""
    priced = with_price(usage, prices, "usage_end_time")
    return priced.withColumn("cost_usd", cost_at("total_price"))


def with_single_price(usage: DataFrame, prices: DataFrame) -> DataFrame:
    """Charge each usage row at a single price, without duplicating rows.

    Here periods are end-exclusive, and overlaps resolve to the period with the latest start. Adds
    ``price_start_time``, ``unit_price`` and ``cost_usd``.
    """
    timeline = _build_price_timeline(prices, col("price_end_time")).drop(
        "price_count", "total_price"
    )
    priced = join_timeline(usage, timeline, PRICE_KEY, "usage_end_time")
    return priced.withColumn("cost_usd", cost_at("unit_price"))


def get_current_prices(prices: DataFrame) -> DataFrame:
    """Return the ``current_price`` per SKU and unit: the open-ended price with the latest start."""
    latest_price = max_by("unit_price", "price_start_time").alias("current_price")
    return prices.filter("price_end_time IS NULL").groupBy(*PRICE_KEY).agg(latest_price)


def _build_price_timeline(prices: DataFrame, valid_to: Column) -> DataFrame:
    periods = prices.withColumns(
        {"valid_from": col("price_start_time"), "valid_to": valid_to}
    )
    return flatten_periods(
        periods,
        PRICE_KEY,
        count("*").alias("price_count"),
        F.sum("unit_price").cast("decimal(19,8)").alias("total_price"),
        F.max("price_start_time").alias("price_start_time"),
        max_by("unit_price", "price_start_time").alias("unit_price"),
    )
