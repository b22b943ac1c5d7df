"""SQL warehouse cost reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    try_divide,
    when,
)

from costloom.functions.filters import matches_selection
from costloom.functions.money import cast_for_addition, total_quantity, round_two_places
from costloom.functions.times import (
    truncate_to_hour,
    month_of,
    truncate_to_period,
    explode_periods,
)
from costloom.operators.allocation import build_hourly_ledger, compute_hourly_cost
from costloom.operators.changes import as_of_join
from costloom.operators.intervals import build_counter_intervals
from costloom.operators.pricing import aggregate_cost, with_cost
from costloom.operators.warehouses import (
    UNKNOWN,
    WAREHOUSE_KEY,
    node_count,
    with_latest_state,
)
from costloom.params import ALL, ALL_DATES, GRAINS, DateRange, Grain, Selection
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large

# Display labels for the two cost models.
SERVERLESS_LABEL = "Serverless (no idle VM cost)"
PROVISIONED_LABEL = "Classic/Pro (idle VM cost accrues)"


def warehouse_cost(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    grain: Grain = "Day",
    workspace_ids: Selection = ALL,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Aggregate cost and DBUs by period, warehouse and SKU, with each warehouse's latest state."""
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    usage = tables.warehouse_usage.filter(
        matches_selection("workspace_id", workspace_ids)
    )
    time_key = truncate_to_period("usage_date", grain).alias("time_key")
    costs = aggregate_cost(usage, tables.prices, time_key, *WAREHOUSE_KEY, "sku_name")
    return with_latest_state(costs, tables.warehouses, sample_from=usage).select(
        "time_key",
        "warehouse_id",
        "warehouse_name",
        "warehouse_type",
        "warehouse_size",
        "wh_status",
        "workspace_id",
        "sku_name",
        "cost_usd",
        "dbus",
    )


def warehouse_cost_by_grain(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Roll up each warehouse's daily cost to day, week, month, quarter and year grains."""
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    return (
        aggregate_cost(
            tables.warehouse_usage, tables.prices, "usage_date", "warehouse_id"
        )
        .select("*", explode_periods("usage_date", GRAINS))
        .groupBy("grain", "time_key", "warehouse_id")
        .agg(F.sum("cost_usd").alias("cost_usd"), F.sum("dbus").alias("dbus"))
    )


def warehouse_cost_as_configured(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Aggregate monthly warehouse cost by point-in-time type and size, to show resize impact."""
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    config_columns = ["warehouse_type", "warehouse_size"]
    group_keys = [*WAREHOUSE_KEY, "usage_end_time", month_of("usage_date")]
    costs = materialize_if_large(
        aggregate_cost(tables.warehouse_usage, tables.prices, *group_keys)
    )
    config_changes = tables.warehouses.select(
        *WAREHOUSE_KEY, "change_time", *config_columns
    )
    return (
        as_of_join(
            costs, config_changes, WAREHOUSE_KEY, "usage_end_time", "change_time"
        )
        .fillna(UNKNOWN, config_columns)
        .groupBy("month", "warehouse_id", *config_columns)
        .agg(
            F.sum("cost_usd").alias("cost_usd"),
            F.sum("dbus").alias("dbus"),
            count_distinct(truncate_to_hour("usage_end_time")).alias("billed_hours"),
        )
    )


def serverless_vs_classic(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
    node_hour_rate: Decimal = Decimal(0),
) -> DataFrame:
    """Estimate each warehouse's total cost including VMs, to compare serverless and classic.

    Serverless pricing includes VM cost. Other warehouses also incur ``node_hour_rate`` per node
    per billed hour, whether active or idle. Idle hours are estimated as billed hours minus hours
    with a finished statement. USD amounts are rounded to two decimal places.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    totals = (
        build_hourly_ledger(
            compute_hourly_cost(tables.warehouse_usage, tables.prices),
            tables.finished_statements,
        )
        .groupBy("warehouse_id")
        .agg(
            F.sum("hour_dbus").alias("total_dbus"),
            F.sum("hour_cost_usd").alias("cost_usd"),
            count_if("is_billed").alias("billed_hours"),
            count_if(col("finished") > 0).alias("active_query_hours"),
        )
        .filter("billed_hours > 0")
    )
    is_serverless = col("warehouse_type").contains("SERVERLESS")
    provisioned_rate = node_count() * lit(Decimal(str(node_hour_rate)))
    hourly_vm_rate = (
        when(is_serverless, 0).otherwise(provisioned_rate).cast("decimal(16,8)")
    )
    idle_hours = expr("greatest(billed_hours - active_query_hours, 0)")
    vm_cost = hourly_vm_rate * col("billed_hours")
    label = when(is_serverless, SERVERLESS_LABEL).otherwise(PROVISIONED_LABEL)
    return with_latest_state(
        materialize_if_large(totals), tables.warehouses, ["warehouse_id"]
    ).select(
        "warehouse_id",
        "warehouse_name",
        "warehouse_type",
        "warehouse_size",
        node_count().alias("node_count"),
        "total_dbus",
        round_two_places(col("cost_usd")).alias("dbu_cost_usd"),
        "billed_hours",
        "active_query_hours",
        idle_hours.alias("estimated_idle_hours"),
        round_two_places(vm_cost).alias("estimated_vm_cost_usd"),
        round_two_places(hourly_vm_rate * idle_hours).alias(
            "estimated_idle_vm_cost_usd"
        ),
        round_two_places(cast_for_addition("cost_usd") + vm_cost).alias(
            "total_estimated_cost_usd"
        ),
        label.alias("cost_model_label"),
    )


def serverless_migration_estimate(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Estimate serverless cost and savings for each classic or pro warehouse, excluding VM cost.

    Assumes DBUs are consumed at the current rate, but only during ``busy_hours``: the portion of
    metered ``up_hours`` with at least one running statement. The price is the average cost per DBU
    across all serverless warehouses, regardless of the ``warehouse_ids`` filter.
    """
    all_tables = MeteringTables(spark, source, dates)
    selected_tables = MeteringTables(spark, source, dates, warehouse_ids)
    billed_totals = (
        with_cost(all_tables.warehouse_usage, all_tables.prices)
        .groupBy("warehouse_id")
        .agg(F.sum("cost_usd").alias("cost_usd"), total_quantity().alias("dbus"))
    )
    totals_with_state = with_latest_state(
        materialize_if_large(billed_totals), all_tables.warehouses, ["warehouse_id"]
    )
    is_serverless = col("warehouse_type").contains("SERVERLESS")
    mean_price = expr("try_divide(double(sum(cost_usd)), double(sum(dbus)))")
    serverless_rate = totals_with_state.filter(is_serverless).agg(mean_price).scalar()

    usage_events = selected_tables.warehouse_usage.filter(
        "usage_end_time > usage_start_time"
    ).selectExpr(
        "warehouse_id", "stack(2, usage_start_time, 1, 0, usage_end_time, -1, 0)"
    )
    statement_events = selected_tables.warehouse_statements.filter(
        "end_time > start_time"
    ).selectExpr("warehouse_id", "stack(2, start_time, 0, 1, end_time, 0, -1)")
    events = usage_events.union(statement_events).toDF(
        "warehouse_id", "time", "metered", "running"
    )
    utilization = (
        build_counter_intervals(events, ["warehouse_id"], ["metered", "running"])
        .filter("metered > 0")
        .groupBy("warehouse_id")
        .agg(
            F.sum("hours").alias("up_hours"),
            expr("sum(if(running > 0, hours, 0)) busy_hours"),
        )
    )
    return (
        totals_with_state.filter(
            ~is_serverless & matches_selection("warehouse_id", warehouse_ids)
        )
        .select(billed_totals.columns)
        .join(utilization, "warehouse_id", "left")
        .fillna(0, ["up_hours", "busy_hours"])
        .withColumn(
            "serverless_usd",
            col("dbus") * serverless_rate * try_divide("busy_hours", "up_hours"),
        )
        .withColumn("saving_usd", col("cost_usd") - col("serverless_usd"))
    )
