"""Reconciliation checks over the 30 days up to a report date. Run after any config change."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from costloom.functions.attribution import tagging_status
from costloom.functions.money import (
    cost_at,
    percent,
    sum_or_zero,
    sum_where,
    round_two_places,
)
from costloom.operators.allocation import (
    get_billed_hours,
    build_hourly_ledger,
    compute_hourly_cost,
    aggregate_hourly_groups,
    is_active_hour,
    with_hour_totals,
    with_shares,
)
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import PRICE_KEY
from costloom.operators.summaries import percent_of_total
from costloom.params import DateRange
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source


def billing_total_check(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Price warehouse usage at current rates as a rough control total for the allocated cost.

    This is deliberately independent of the reports' pricing logic. It uses every open-ended price,
    regardless of start time or currency.
    """
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    current_rates = tables.all_prices.filter(
        "price_end_time IS NULL AND unit_price IS NOT NULL"
    )
    return lookup_join(
        tables.warehouse_usage, current_rates, PRICE_KEY, "inner"
    ).select(
        lit("billing_total_sql_warehouses").alias("check_label"),
        round_two_places(F.sum(cost_at("unit_price"))).alias("cost_usd"),
    )


def billed_vs_allocated_check(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Reconcile billed warehouse cost with the cost allocated to tenants by statement share.

    The difference is the cost of idle hours, with a target of under 1%. ``allocated_usd`` is
    summed from the actual shares, so it also reveals any cost lost during allocation.
    """
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    tenant_groups = aggregate_hourly_groups(tables.finished_statements, "tenant_key")
    hourly_totals = with_hour_totals(
        compute_hourly_cost(tables.warehouse_usage, tables.prices), tenant_groups
    )
    billed = hourly_totals.select(
        col("hour_cost_usd").alias("billed_usd"),
        when(~is_active_hour(), col("hour_cost_usd")).alias("unallocated_usd"),
    )
    allocated = with_shares(tenant_groups, hourly_totals).selectExpr(
        "cost_usd AS allocated_usd"
    )
    amount_columns = ["billed_usd", "allocated_usd", "unallocated_usd"]
    scaled_delta = F.abs("unallocated_usd").cast("decimal(34,14)") * 100
    return (
        billed.unionByName(allocated, allowMissingColumns=True)
        .agg(*(sum_or_zero(name).alias(name) for name in amount_columns))
        .withColumn("delta_pct", percent(col("unallocated_usd"), col("billed_usd")))
        .withColumn("within_target", scaled_delta < F.abs("billed_usd"))
    )


def tagging_hygiene_check(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Return the percentage of usage rows with a tag, only an identity, or neither.

    The percentage with neither should be 0.
    """
    return (
        MeteringTables(spark, source, DateRange.trailing(report_date))
        .usage.groupBy(tagging_status().alias("resolution_status"))
        .agg(
            count("*").alias("row_count"),
            round_two_places(F.sum("usage_quantity")).alias("total_dbus"),
        )
        .withColumn("pct_rows", percent_of_total("row_count"))
    )


def orphaned_query_check(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Count statements with no cost because their hour was not billed. Expected to be near 0."""
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    ledger = build_hourly_ledger(
        get_billed_hours(tables.warehouse_usage), tables.warehouse_statements
    )
    return ledger.agg(
        sum_where(~col("is_billed"), "statements").alias("orphaned_query_count")
    )


def attribution_completeness_check(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Measure tenant tag coverage of finished warehouse statements, which should rise over time."""
    return (
        MeteringTables(spark, source, DateRange.trailing(report_date))
        .finished_statements.groupBy(
            col("tenant_resolution_method").alias("resolution")
        )
        .agg(count("*").alias("query_count"))
        .withColumn("pct_queries", percent_of_total("query_count"))
    )


def self_check_run(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Combine the key metrics of the four standard checks into one report.

    ``check_no`` 1 is the billing total, 2 the percentage of usage rows by attribution, 3 the
    orphaned statement count and 4 the percentage of statements by attribution.
    """
    checks = [
        (billing_total_check, col("check_label"), "cost_usd"),
        (tagging_hygiene_check, col("resolution_status"), "pct_rows"),
        (orphaned_query_check, lit("orphaned_query_count"), "orphaned_query_count"),
        (attribution_completeness_check, col("resolution"), "pct_queries"),
    ]
    results = [
        check(spark, source, report_date=report_date).select(
            lit(check_no).alias("check_no"),
            label.alias("label"),
            round_two_places(col(value_column)).alias("value"),
        )
        for check_no, (check, label, value_column) in enumerate(checks, start=1)
    ]
    return reduce(DataFrame.unionByName, results)
