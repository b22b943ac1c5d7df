"""Monthly tenant bills and adjustments to previously issued bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from costloom.functions.attribution import resolve_owner
from costloom.functions.money import apply_discount, sum_or_zero
from costloom.functions.times import month_of, truncate_to_period
from costloom.operators.billing import aggregate_billing_inputs, compute_daily_charges
from costloom.operators.tenants import with_tenant_as_of
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize
from costloom.sources.versioned import collect_distinct_days, open_table

# Shares are doubles, so allow this much error relative to the sum of absolute line amounts.
TOLERANCE = 1e-9

# Ignore adjustments up to this size: a retraction and its restatement can leave a small residual.
MIN_ADJUSTMENT_USD = 1e-6


class UnbalancedBillError(RuntimeError):
    """Raised when line items do not reconcile with the billed total."""


def monthly_tenant_chargeback(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    discount: float = 0.0,
    month: date | None = None,
) -> DataFrame:
    """Write and return ``tenant_bills``: monthly charges per tenant across all products.

    Active warehouse-hours are allocated by statement share (QUERY_SHARE). All other usage, including
    idle hours, is charged to its owner (DIRECT). Principals are mapped as of the usage date.

    Nothing is written unless the line items reconcile with the total usage cost. A run overwrites
    every month found in the input, or only the month containing the date ``month`` if given.
    """
    tables = MeteringTables(spark, source)
    month = month and month.replace(day=1)
    costs, groups = aggregate_billing_inputs(
        tables.usage, tables.prices, tables.finished_statements, month=month
    )
    lines = bill_lines(compute_daily_charges(costs, groups), tables.mapping)
    lines = materialize(
        lines.withColumn("net_usd", apply_discount("list_usd", discount))
    )
    validate_balance(lines, costs)

    bills = open_table(spark, target, "tenant_bills", "month")
    months = {month} if month else collect_distinct_days(lines, "month")
    bills.replace_days(lines.filter(col("month").isin(months)), months)
    return bills.read()


def tenant_bill_adjustments(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    discount: float = 0.0,
) -> DataFrame:
    """Write and return ``bill_adjustments``: debits and credits for late-arriving usage.

    Usage ingested after the ``month`` it is charged to is billed as a DEBIT or CREDIT in its
    ingestion month, ``bill_month``, using the same allocation as the original bill. A bill's line
    items depend only on usage ingested that month, so later arrivals do not change them.

    Nothing is written unless each month's invoice and adjustments reconcile with its final cost.
    """
    tables = MeteringTables(spark, source)
    usage = tables.usage.withColumn(
        "bill_month", truncate_to_period("ingestion_date", "Month")
    )
    costs, groups = aggregate_billing_inputs(
        usage, tables.prices, tables.finished_statements, "bill_month"
    )
    charges = compute_daily_charges(costs, groups, "bill_month")
    is_late = col("bill_month") > truncate_to_period("day", "Month")
    lines = materialize(
        bill_lines(charges.filter(is_late), tables.mapping, "bill_month")
    )

    invoiced = charges.filter(~is_late).select(
        month_of("day"), col("cost_usd").alias("list_usd")
    )
    final_costs = compute_daily_charges(costs, groups).select(
        month_of("day"), "cost_usd"
    )
    validate_balance(
        lines.select(invoiced.columns).union(invoiced), final_costs, "month"
    )

    adjustments = open_table(spark, target, "bill_adjustments", "bill_month")
    adjustments.replace(
        lines.filter(F.abs("list_usd") > MIN_ADJUSTMENT_USD).select(
            "bill_month",
            "month",
            "tenant_key",
            "basis",
            when(col("list_usd") > 0, "DEBIT").otherwise("CREDIT").alias("line_type"),
            "list_usd",
            apply_discount("list_usd", discount).alias("net_usd"),
        )
    )
    return adjustments.read()


def bill_lines(charges: DataFrame, mapping: DataFrame, *keys: str) -> DataFrame:
    """Aggregate daily charges into ``list_usd`` by ``keys``, month, tenant and basis."""
    return (
        with_tenant_as_of(charges, mapping, "day")
        .groupBy(*keys, month_of("day"), resolve_owner().alias("tenant_key"), "basis")
        .agg(F.sum("cost_usd").alias("list_usd"))
    )


def validate_balance(lines: DataFrame, costs: DataFrame, *keys: str) -> None:
    """Raise ``UnbalancedBillError`` unless line items and costs reconcile per ``keys`` group."""
    amounts = lines.select(*keys, "list_usd").unionByName(
        costs.select(*keys, "cost_usd"), allowMissingColumns=True
    )
    totals = amounts.groupBy(*keys).agg(
        sum_or_zero("list_usd").alias("charged_usd"),
        sum_or_zero("cost_usd").alias("cost_usd"),
        greatest(F.sum(F.abs("list_usd")), lit(1.0)).alias("volume_usd"),
    )
    abs_diff = F.abs(col("charged_usd") - col("cost_usd"))
    if unbalanced := totals.filter(abs_diff > TOLERANCE * col("volume_usd")).first():
        raise UnbalancedBillError(
            f"the lines do not add up to the cost: {unbalanced.asDict()}"
        )
