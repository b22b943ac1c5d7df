"""Cost attribution by the tenant tag on usage records, a simple approach for dedicated compute.

All products are included. Tags are not normalized, and usage without one is labelled "Untagged".
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    isnotnull,
    isnull,
    lag,
    last_day,
    lit,
    when,
)

from costloom.functions.attribution import tag_or_untagged, tagging_status
from costloom.functions.money import cast_for_addition, percent, sum_or_zero, sum_where
from costloom.functions.times import month_of, truncate_to_period
from costloom.operators.pricing import PRICE_KEY, aggregate_cost, with_cost
from costloom.operators.ranking import relabel_non_top_keys, with_row_number
from costloom.operators.series import fill_calendar, get_value_range
from costloom.params import ALL_DATES, DateRange, Grain, TopN, resolve_report_date
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large

OTHER_TENANTS = "Other (not top-N)"


def tenant_cost_by_tag(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    grain: Grain = "Day",
    top_n: TopN = 10,
) -> DataFrame:
    """Aggregate cost per period for the top N tenants, grouping the rest into one bucket.

    Tenants, including "Untagged", are ranked by cost over the whole date range.
    """
    tables = MeteringTables(spark, source, dates)
    tenant_costs = aggregate_cost(
        tables.usage,
        tables.prices,
        truncate_to_period("usage_date", grain).alias("time_key"),
        tag_or_untagged().alias("tenant"),
        isnotnull("tag_tenant").cast("int").alias("is_tagged"),
    )
    return (
        relabel_non_top_keys(
            materialize_if_large(tenant_costs), "tenant", top_n, OTHER_TENANTS
        )
        .groupBy("time_key", "tenant", "is_tagged")
        .agg(F.sum("cost_usd").alias("cost_usd"), F.sum("dbus").alias("dbus"))
        .withColumn("tag_resolution_method", lit("TAG"))
    )


def untagged_spend(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    grain: Grain = "Day",
) -> DataFrame:
    """Break down each period's cost by tagging status: tenant tag, identity only or no owner.

    Each product has separate rows per SKU to avoid summing quantities in different units. The SKU
    column is dropped from the output.
    """
    tables = MeteringTables(spark, source, dates)
    sku_costs = aggregate_cost(
        tables.usage,
        tables.prices,
        truncate_to_period("usage_date", grain).alias("time_key"),
        "billing_origin_product",
        "sku_name",
        tagging_status().alias("resolution_method"),
    )
    return (
        sku_costs.drop("sku_name")
        .withColumn(
            "total_cost_in_period",
            F.sum("cost_usd").over(Window.partitionBy("time_key")),
        )
        .withColumn(
            "pct_of_total", percent(col("cost_usd"), col("total_cost_in_period"))
        )
    )


def tagged_share_trend(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    grain: Grain = "Week",
) -> DataFrame:
    """Report tagged and untagged cost and the distinct tag count per period, to track adoption."""
    tables = MeteringTables(spark, source, dates)
    time_key = truncate_to_period("usage_date", grain).alias("time_key")
    tagged_cost = sum_where(isnotnull("tag_tenant"), "cost_usd")
    return (
        aggregate_cost(tables.usage, tables.prices, time_key, "tag_tenant")
        .groupBy("time_key")
        .agg(
            tagged_cost.alias("tagged_usd"),
            sum_where(isnull("tag_tenant"), "cost_usd").alias("untagged_usd"),
            percent(tagged_cost, F.sum("cost_usd")).alias("tagged_pct"),
            count("tag_tenant").alias("tenants"),
        )
    )


def tenant_month_over_month(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Compute each tenant's monthly cost, month-over-month change and rank.

    Months without usage are zero-filled, so tenants that start or stop are easy to spot.
    """
    tables = MeteringTables(spark, source, dates)
    month = month_of("usage_date")
    costs = aggregate_cost(
        tables.usage, tables.prices, tag_or_untagged().alias("tenant"), month
    )
    previous_cost = lag("cost_usd").over(Window.partitionBy("tenant").orderBy("month"))
    monthly_changes = (
        fill_calendar(
            costs.drop("dbus"),
            ["tenant"],
            "month",
            get_value_range(tables.usage, month),
            "MONTH",
        )
        .withColumn("previous_usd", previous_cost)
        .withColumn(
            "change_usd",
            cast_for_addition("cost_usd") - cast_for_addition("previous_usd"),
        )
    )
    return with_row_number(
        monthly_changes, [desc("cost_usd"), "tenant"], "month_rank", within=["month"]
    )


def tenant_cost_change_causes(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date | None = None,
    days: int = 28,
) -> DataFrame:
    """Decompose each tenant's cost change into price, volume and mix effects.

    Compares the last ``days`` days with the preceding period of the same length. For SKUs used in
    both periods, ``volume_usd`` is the quantity change at the previous average price, and
    ``price_usd`` is the remainder. ``mix_usd`` covers SKUs that were added or dropped. The three
    components sum to the total change.
    """
    report_date = resolve_report_date(report_date)
    start_date = report_date - timedelta(days=2 * days - 1)
    tables = MeteringTables(spark, source, DateRange(start_date, report_date))
    is_previous_period = col("usage_date") < start_date + timedelta(days=days)
    sku_totals = (
        with_cost(tables.usage, tables.prices)
        .groupBy(tag_or_untagged().alias("tenant"), *PRICE_KEY)
        .agg(
            sum_where(is_previous_period, "cost_usd").alias("previous_usd"),
            sum_where(~is_previous_period, "cost_usd").alias("current_usd"),
            sum_where(is_previous_period, "usage_quantity")
            .cast("double")
            .alias("previous_quantity"),
            sum_where(~is_previous_period, "usage_quantity")
            .cast("double")
            .alias("current_quantity"),
        )
    )
    in_both_periods = expr("previous_quantity > 0 AND current_quantity > 0")
    cost_change = (
        cast_for_addition("current_usd") - cast_for_addition("previous_usd")
    ).cast("double")
    volume_effect = expr("previous_usd * (current_quantity / previous_quantity - 1)")
    components = {
        "volume_usd": when(in_both_periods, volume_effect),
        "price_usd": when(in_both_periods, cost_change - volume_effect),
        "mix_usd": when(~in_both_periods, cost_change),
    }
    aggregations = (
        sum_or_zero(name).alias(name)
        for name in ("previous_usd", "current_usd", *components)
    )
    return sku_totals.withColumns(components).groupBy("tenant").agg(*aggregations)


def late_usage_restatement(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Report how records ingested after month end changed each tenant's monthly cost.

    Late-arriving originals and corrections are reported separately. Tenant-months without late
    records are excluded.
    """
    tables = MeteringTables(spark, source, dates)
    is_late = col("ingestion_date") > last_day("usage_date")
    is_original = col("record_type") == "ORIGINAL"
    return (
        with_cost(tables.usage, tables.prices)
        .groupBy(month_of("usage_date"), tag_or_untagged().alias("tenant"))
        .agg(
            sum_where(~is_late, "cost_usd").alias("at_close_usd"),
            sum_where(is_late & is_original, "cost_usd").alias("late_original_usd"),
            sum_where(is_late & ~is_original, "cost_usd").alias("correction_usd"),
            F.sum("cost_usd").alias("final_usd"),
            count_if(is_late).alias("late_rows"),
        )
        .filter("late_rows > 0")
    )
