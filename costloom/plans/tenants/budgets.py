"""Tenant spend tracked against monthly budgets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    day,
    explode,
    greatest,
    lit,
    max_by,
    sequence,
    when,
    zeroifnull,
)

from costloom.operators.billing import aggregate_billing_inputs, compute_daily_charges
from costloom.operators.changes import latest
from costloom.operators.tenants import is_active, with_tenant_as_of
from costloom.params import DateRange, resolve_report_date
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source


def tenant_budget_burn(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Compare each tenant's month-to-date cost with its budget and project when it runs out.

    Cost follows the billing logic, net of the tenant's discount. If several budgets are active, the
    last one entered is used. The rest of the month is projected at the month-to-date daily average.
    ``run_out_date`` is the first day, actual or projected, whose running total exceeds the budget.
    """
    tables = MeteringTables(spark, source)
    as_of_date = resolve_report_date(report_date)
    month = DateRange.month_of(as_of_date)
    costs, statement_groups = aggregate_billing_inputs(
        tables.usage, tables.prices, tables.finished_statements, month=as_of_date
    )
    charges = compute_daily_charges(costs, statement_groups).filter(
        col("day").between(month.first, as_of_date)
    )
    daily_spend = (
        with_tenant_as_of(charges, tables.mapping, "day")
        .groupBy(coalesce("tag_tenant", "mapped_tenant_id").alias("tenant_id"), "day")
        .agg(F.sum("cost_usd").alias("list_usd"))
    )
    active_budgets = tables.table("tenant_budgets").filter(is_active(as_of_date))
    budgets = latest(
        active_budgets.filter(col("effective_from") <= as_of_date),
        ["tenant_id"],
        ["budget_id"],
    )

    cumulative_window = Window.partitionBy("tenant_id").orderBy("day")
    cumulative_net_cost = zeroifnull(F.sum("list_usd").over(cumulative_window)) * (
        1 - col("discount")
    )
    # The cumulative sum is constant after the report date, so extrapolate it by elapsed days.
    running_total = cumulative_net_cost * (
        greatest(day("day"), lit(as_of_date.day)) / as_of_date.day
    )
    month_to_date = F.max(when(col("day") == as_of_date, col("total_usd")))
    is_over_budget = col("total_usd") > col("monthly_budget_usd")
    return (
        budgets.withColumn("discount", zeroifnull("discount").cast("decimal(5,4)"))
        .withColumn("day", explode(sequence(lit(month.first), lit(month.last))))
        .join(daily_spend, ["tenant_id", "day"], "left")
        .withColumn("total_usd", running_total)
        .groupBy("tenant_id", "monthly_budget_usd", "discount")
        .agg(
            month_to_date.alias("month_to_date_usd"),
            (col("monthly_budget_usd") - month_to_date).alias("remaining_usd"),
            max_by("total_usd", "day").alias("projected_usd"),
            F.min(when(is_over_budget, col("day"))).alias("run_out_date"),
        )
    )
