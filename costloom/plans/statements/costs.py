"""Per-statement cost allocation.

Each billed warehouse-hour's cost is allocated across all statements that started in it, regardless
of status, because failed statements also consume compute.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, when

from costloom.functions.attribution import statement_tenant_columns
from costloom.functions.filters import is_finished
from costloom.functions.money import sum_where
from costloom.functions.times import truncate_to_hour
from costloom.operators.allocation import (
    allocate_hourly_cost,
    compute_hourly_cost,
    filter_top_cost_candidate_hours,
    with_hour_totals,
    with_shares,
)
from costloom.operators.intervals import split_by_hour
from costloom.operators.ranking import PER_TASK_LIMIT
from costloom.operators.series import get_value_range
from costloom.operators.tenants import with_current_tenant
from costloom.params import (
    ALL,
    ALL_DATES,
    DateRange,
    Selection,
    TopN,
    resolve_report_date,
    top_count,
)
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large
from costloom.sources.versioned import VersionedTable

STATEMENT_COLUMNS = (
    "statement_id",
    "workspace_id",
    "warehouse_id",
    "hour_start",
    "start_time",
    "end_time",
    "executed_by",
    "execution_status",
    "client_application",
    "from_result_cache",
    "query_source_type",
    "query_source_id",
    "tenant_key",
    "tenant_resolution_method",
    "compute_ms",
    "execution_duration_ms",
    "total_duration_ms",
    "total_task_duration_ms",
    "queue_ms",
)
WORK_COLUMNS = (
    "read_rows",
    "produced_rows",
    "read_bytes",
    "written_bytes",
    "spilled_local_bytes",
)
COST_COLUMNS = (
    "hour_cost_usd",
    "hour_dbus",
    "total_compute_ms_in_hour",
    "cost_usd",
    "dbus",
)
ALL_COLUMNS = STATEMENT_COLUMNS + WORK_COLUMNS + COST_COLUMNS

# Maps internal column names to their names in the published datasets.
PUBLISHED_NAMES = {
    "hour_start": "query_start_hour",
    "cost_usd": "query_attributed_dollars_estimation",
    "dbus": "query_attributed_dbus_estimation",
}


class CostingPlan(NamedTuple):
    """Statements with their tenant, and the transform that adds ``cost_usd`` and ``dbus``.

    Shares are always computed against all statements in the hour, so a report can filter
    ``statements`` before calling ``add_costs``. This saves work without inflating any share.
    """

    statements: DataFrame
    add_costs: Callable[[DataFrame], DataFrame]


def build_costing_plan(
    tables: MeteringTables,
    stored_costs: str | None = None,
    predicate: Column | bool = True,
    top_n: TopN = "all",
) -> CostingPlan:
    """Build a plan that costs at least the ``top_n`` costliest statements matching ``predicate``.

    If ``stored_costs`` is the path of a ``cost_per_query_table``, costs are read from that table.
    """
    predicate = lit(predicate)
    if stored_costs:
        precomputed_costs = tables.narrow(
            VersionedTable(tables.spark, stored_costs).read(), "query_date"
        )
        internal_names = {
            published: internal for internal, published in PUBLISHED_NAMES.items()
        }
        return CostingPlan(
            precomputed_costs.withColumnsRenamed(internal_names).filter(predicate),
            lambda df: df,
        )

    statements = tables.warehouse_statements
    hourly_costs = compute_hourly_cost(tables.warehouse_usage, tables.prices)
    if (limit := top_count(top_n)) is None or limit > PER_TASK_LIMIT:
        hourly_totals = candidate_hours = with_hour_totals(hourly_costs, statements)
    else:
        weight = when(predicate, col("compute_ms"))
        hourly_totals = with_hour_totals(
            hourly_costs, statements, lightest=F.min(weight), heaviest=F.max(weight)
        )
        candidate_hours = filter_top_cost_candidate_hours(hourly_totals, limit)
    return CostingPlan(
        statements.filter(predicate),
        partial(with_shares, hours=hourly_totals, only=candidate_hours),
    )


def statement_costs(
    tables: MeteringTables, stored_costs: str | None = None
) -> DataFrame:
    """Return every statement in a billed hour with its tenant, ``cost_usd`` and ``dbus``."""
    statements, add_costs = build_costing_plan(tables, stored_costs)
    return add_costs(statements)


def cost_per_query(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
    mapped_on: date | None = None,
) -> DataFrame:
    """Return each statement with its query source, tenant and share of the hourly cost.

    The tenant is resolved from the statement's tag, falling back to its principal. Pass a report
    date as ``mapped_on`` to check the principal mapping before that fallback.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    statements, add_costs = build_costing_plan(tables)
    if mapped_on:
        statements = with_current_tenant(statements, tables.mapping, mapped_on)
        statements = statements.withColumns(statement_tenant_columns(mapped=True))
    return (
        add_costs(statements).select(*ALL_COLUMNS).withColumnsRenamed(PUBLISHED_NAMES)
    )


def cost_per_query_mapped(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    report_date: date | None = None,
) -> DataFrame:
    """Return each statement's cost and tenant, resolved by tag, then mapping, then principal."""
    return cost_per_query(
        spark, source, dates=dates, mapped_on=resolve_report_date(report_date)
    ).select(
        "statement_id",
        "warehouse_id",
        "executed_by",
        "tenant_key",
        "tenant_resolution_method",
        PUBLISHED_NAMES["cost_usd"],
    )


def overlap_weighted_query_cost(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
) -> DataFrame:
    """Compute each statement's cost across every hour it overlaps, not just its start hour.

    Compute time is prorated over the statement's duration, and usage is assigned to its start
    hour. This is fairer to statements that run concurrently with long-running ones.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    usage = tables.warehouse_usage.withColumn(
        "hour_start", truncate_to_hour("usage_start_time")
    )
    hourly_costs = materialize_if_large(compute_hourly_cost(usage, tables.prices))
    billed_range = get_value_range(hourly_costs, "hour_start")
    segments = split_by_hour(
        tables.warehouse_statements, "start_time", "end_time", billed_range
    )
    segments = segments.withColumn("compute_ms", col("compute_ms") * col("fraction"))
    group_keys = ["statement_id", "warehouse_id", "hours_touched"]
    segment_costs = allocate_hourly_cost(segments, hourly_costs, "left").select(
        *group_keys, "cost_usd"
    )
    # Nearly all statements fall within a single hour and need no re-aggregation.
    multi_hour_costs = (
        segment_costs.filter("hours_touched > 1")
        .groupBy(group_keys)
        .agg(F.sum("cost_usd"))
    )
    return segment_costs.filter("hours_touched = 1").union(multi_hour_costs)


def source_object_cost(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    stored_costs: str | None = None,
) -> DataFrame:
    """Aggregate total and wasted cost per job, dashboard, notebook, alert or saved query.

    ``unfinished_usd`` is the cost of failed or cancelled statements.
    """
    return (
        statement_costs(MeteringTables(spark, source, dates), stored_costs)
        .groupBy("workspace_id", "query_source_type", "query_source_id")
        .agg(
            count("*").alias("statements"),
            count_distinct("executed_by").alias("principals"),
            F.sum("cost_usd").alias("cost_usd"),
            sum_where(~is_finished(), "cost_usd").alias("unfinished_usd"),
        )
    )
