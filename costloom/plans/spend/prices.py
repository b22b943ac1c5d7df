"""Reports on price list errors and the cost impact of price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, when, zeroifnull

from costloom.functions.money import cast_for_addition, cost_at, total_quantity
from costloom.functions.times import month_of
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import PRICE_KEY, get_current_prices, with_cost
from costloom.params import ALL_DATES, DateRange
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source


def usage_pricing_audit(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report usage left unpriced or double-charged by price gaps and overlaps, per day and SKU.

    The ``finding`` is NO_PRICE, NO_AMOUNT (a price without an amount) or SEVERAL_PRICES.
    ``excess_usd`` is the overcharge relative to the price with the latest start time.
    """
    tables = MeteringTables(spark, source, dates)
    finding = (
        when(isnull("price_count"), "NO_PRICE")
        .when(col("price_count") > 1, "SEVERAL_PRICES")
        .when(isnull("unit_price"), "NO_AMOUNT")
    )
    excess_cost = cost_at(col("total_price") - zeroifnull("unit_price"))
    return (
        with_cost(tables.usage, tables.prices)
        .withColumn("finding", finding)
        .filter("finding IS NOT NULL")
        .groupBy("usage_date", *PRICE_KEY, "finding")
        .agg(
            count("*").alias("usage_rows"),
            total_quantity().alias("quantity"),
            F.sum(excess_cost).alias("excess_usd"),
        )
    )


def price_change_impact(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Compare monthly billed cost per SKU with the cost of the same usage at the current price.

    The comparison is null for a SKU that has no current price.
    """
    tables = MeteringTables(spark, source, dates)
    priced_usage = with_cost(tables.usage, tables.prices)
    # Reprice per row: multiplying a month's total quantity would lose decimal precision.
    repriced_cost = when(isnotnull("current_price"), cost_at("current_price"))
    return (
        lookup_join(priced_usage, get_current_prices(tables.prices), PRICE_KEY)
        .groupBy(month_of("usage_date"), *PRICE_KEY)
        .agg(
            total_quantity().alias("quantity"),
            F.sum("cost_usd").alias("billed_usd"),
            F.max("current_price").alias("current_price"),
            F.sum(repriced_cost).alias("current_usd"),
        )
        .withColumn(
            "difference_usd",
            cast_for_addition("current_usd") - cast_for_addition("billed_usd"),
        )
    )
