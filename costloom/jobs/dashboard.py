"""Refresh the datasets used by the dashboard pages."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from costloom.functions.filters import is_warehouse_usage
from costloom.functions.money import sum_or_zero
from costloom.functions.times import truncate_to_period
from costloom.operators.pricing import aggregate_cost
from costloom.params import DateRange, Grain
from costloom.plans.statements.costs import PUBLISHED_NAMES, cost_per_query
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large, new_folder
from costloom.sources.versioned import open_table


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    dates: DateRange | None = None,
    grain: Grain = "Day",
) -> DataFrame:
    """Overwrite the five tables under ``dashboard/`` for a date range and return their totals.

    The range defaults to the last 30 days. The first three tables aggregate the same usage by
    different dimensions, so their totals must match.
    """
    target = target or new_folder(spark)
    dates = dates or DateRange.trailing()
    tables = MeteringTables(spark, source, dates)
    costs = materialize_if_large(
        aggregate_cost(
            tables.usage,
            tables.prices,
            truncate_to_period("usage_date", grain).alias("time_key"),
            "sku_name",
            col("tag_tenant").alias("tenant"),
            "workspace_id",
            "billing_origin_product",
            when(is_warehouse_usage(), col("warehouse_id")).alias("warehouse_id"),
        )
    )
    datasets = {
        "cost_overview": _aggregate_totals(costs, "time_key", "sku_name"),
        "cost_by_tenant": _aggregate_totals(costs, "time_key", "tenant"),
        "workspace_segmentation": _aggregate_totals(
            costs, "workspace_id", "billing_origin_product"
        ),
        "warehouse_monitoring": _aggregate_totals(
            costs.dropna(subset="warehouse_id"), "warehouse_id"
        ),
        "cost_per_query": cost_per_query(spark, source, dates=dates),
    }

    @inheritable_thread_target(spark)
    def publish(name: str) -> DataFrame:
        table = open_table(spark, target, f"dashboard/{name}")
        table.replace(datasets[name])
        return table.read().select(
            lit(name).alias("data_set"),
            count("*").alias("row_count"),
            sum_or_zero(_cost_column(name)).cast("double").alias("cost_usd"),
        )

    # The writes are independent, so run them concurrently to use otherwise idle cores.
    with ThreadPoolExecutor(len(datasets)) as pool:
        return reduce(DataFrame.unionByName, pool.map(publish, datasets))


def _aggregate_totals(costs: DataFrame, *keys: str) -> DataFrame:
    return costs.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("cost_usd", "dbus"))
    )


def _cost_column(dataset_name: str) -> str:
    return (
        PUBLISHED_NAMES["cost_usd"] if dataset_name == "cost_per_query" else "cost_usd"
    )
