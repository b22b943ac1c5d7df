"""The statement view: statement costs filtered, ranked, grouped and formatted for display.

``statement_detail_page`` builds the full view. The other reports cover common use cases and compute
only what they return. All of them can read a stored ``cost_per_query_table`` (``stored_costs``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc

from costloom.functions.bars import COST_COLOUR, UNITS_COLOUR, data_bar
from costloom.functions.filters import parse_selection, matches_selection
from costloom.functions.money import apply_discount
from costloom.functions.times import hour_or_day
from costloom.operators.joins import lookup_join
from costloom.operators.ranking import get_top_keys_by_cost, get_top_n
from costloom.operators.summaries import with_extremes
from costloom.operators.warehouses import (
    WAREHOUSE_KEY,
    extract_warehouse_ids,
    get_latest_states,
)
from costloom.params import (
    ALL,
    ALL_DATES,
    DateRange,
    GroupKey,
    RankDimension,
    Selection,
    TimeLevel,
    TopN,
)
from costloom.plans.statements.costs import (
    COST_COLUMNS,
    PUBLISHED_NAMES,
    STATEMENT_COLUMNS,
    build_costing_plan,
    statement_costs,
)
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize

# Map each rank_by and group_by option to its column.
RANK_COLUMNS: dict[RankDimension, str] = {
    "Executed By": "executed_by",
    "Tenant": "tenant_key",
    "Source Type": "query_source_type",
    "Object Id": "query_source_id",
    "Statement Id": "statement_id",
}
GROUP_COLUMNS: dict[GroupKey, str] = {
    "Warehouse Name": "warehouse_name_display",
    "User": "executed_by",
    "Tenant": "tenant_key",
    "Source Type": "query_source_type",
    "Object Id": "query_source_id",
    "Client": "client_application",
    "Workspace Id": "workspace_id",
}

_VIEW_COLUMN_NAMES = PUBLISHED_NAMES | {
    "wh_status": "is_warehouse_deleted",
    "net_usd": "query_attributed_dollars_with_discount",
    "min_net_usd": "fully_loaded_min_usd",
    "max_net_usd": "fully_loaded_max_usd",
    "min_dbus": "fully_loaded_min_dbus",
    "max_dbus": "fully_loaded_max_dbus",
}


def statement_detail_page(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    workspace_ids: Selection = ALL,
    warehouse_ids: Selection = ALL,
    warehouse_names: Selection = ALL,
    tenant_keys: Selection = ALL,
    statement_ids: Selection = ALL,
    discount: float = 0.0,
    top_n: TopN = 25,
    rank_by: RankDimension = "Statement Id",
    group_by: GroupKey = "Warehouse Name",
    time_level: TimeLevel = "DAY",
    stored_costs: str | None = None,
) -> DataFrame:
    """Build the dataset for the statement page, with all filters, selectors and both data bars.

    Returns the statements for the ``top_n`` costliest values of ``rank_by``. Ranking precedes the
    warehouse join, so unknown or unselected warehouse names leave gaps in the ranks. The bars are
    scaled between the minimum and maximum of the returned rows.
    """
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    predicate = _is_selected(workspace_ids, tenant_keys, statement_ids)
    ranked = _get_top_ranked_statements(
        tables,
        stored_costs,
        STATEMENT_COLUMNS + COST_COLUMNS,
        rank_by,
        top_n,
        predicate,
    )
    details = _join_selected_warehouses(ranked, tables, warehouse_names).withColumns(
        {
            "net_usd": apply_discount("cost_usd", discount),
            "group_key_value": col(
                GROUP_COLUMNS.get(group_by, "warehouse_name_display")
            ),
            "time_agg_key": hour_or_day("hour_start", time_level).cast("string"),
        }
    )
    return (
        with_extremes(materialize(details), "net_usd", "dbus")
        .withColumn("allocated_dollars_bar_html", data_bar("net_usd", COST_COLOUR))
        .withColumn("allocated_dbus_bar_html", data_bar("dbus", UNITS_COLOUR))
        .withColumnsRenamed(_VIEW_COLUMN_NAMES)
    )


def statement_detail(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    discount: float = 0.0,
    top_n: TopN = 25,
    stored_costs: str | None = None,
) -> DataFrame:
    """Return the costliest statements with their discounted cost and warehouse name and status.

    Statements whose warehouse is missing from the change log are ranked but not returned.
    """
    tables = MeteringTables(spark, source, dates)
    output_columns = ["statement_id", *WAREHOUSE_KEY, "tenant_key", "cost_usd"]
    ranked = _get_top_ranked_statements(
        tables, stored_costs, [*output_columns, "hour_start"], "Statement Id", top_n
    )
    details = _join_selected_warehouses(ranked, tables).select(
        *output_columns,
        apply_discount("cost_usd", discount).alias("net_usd"),
        "cost_rank",
        "warehouse_name_display",
        "wh_status",
        hour_or_day("hour_start", "DAY").cast("string").alias("time_agg_key"),
    )
    return with_extremes(materialize(details), "net_usd").withColumnsRenamed(
        _VIEW_COLUMN_NAMES
    )


def statement_drilldown(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    workspace_ids: Selection = ALL,
    warehouse_ids: Selection = ALL,
    warehouse_names: Selection = ALL,
    tenant_keys: Selection = ALL,
    statement_ids: Selection = ALL,
    stored_costs: str | None = None,
) -> DataFrame:
    """Return the statements matching all five filters. Filtering does not change their cost.

    Warehouse names are current display names, ``NAME (id:WAREHOUSE_ID)``.
    """
    # Display names end in the warehouse id, so other warehouses can be pruned before allocation.
    if (
        parse_selection(warehouse_ids) is None
        and (display_names := parse_selection(warehouse_names)) is not None
    ):
        warehouse_ids = sorted(extract_warehouse_ids(display_names))
    tables = MeteringTables(spark, source, dates, warehouse_ids)
    predicate = _is_selected(workspace_ids, tenant_keys, statement_ids)
    statements, add_costs = build_costing_plan(tables, stored_costs, predicate)
    return add_costs(
        _join_selected_warehouses(statements, tables, warehouse_names)
    ).select(
        "statement_id", "start_time", "tenant_key", "warehouse_name_display", "cost_usd"
    )


def statement_cost_rank_all(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    stored_costs: str | None = None,
) -> DataFrame:
    """Rank all statements by cost, breaking ties by ``statement_id``."""
    output_columns = ["statement_id", "warehouse_id", "cost_usd"]
    return _get_top_ranked_statements(
        MeteringTables(spark, source, dates),
        stored_costs,
        output_columns,
        "Statement Id",
        "all",
    )


def top_tenant_statements(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    discount: float = 0.0,
    top_n: TopN = 25,
    stored_costs: str | None = None,
) -> DataFrame:
    """Return all statements of the costliest tenants with tenant rank, keyed by client and hour."""
    tables = MeteringTables(spark, source, dates)
    return _get_top_ranked_statements(
        tables, stored_costs, STATEMENT_COLUMNS + COST_COLUMNS, "Tenant", top_n
    ).select(
        "statement_id",
        "tenant_key",
        "cost_rank",
        "cost_usd",
        apply_discount("cost_usd", discount).alias("discounted_usd"),
        col(GROUP_COLUMNS["Client"]).alias("group_key_value"),
        col("hour_start").cast("string").alias("time_agg_key"),
    )


def top_cost_by_dimension(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    top_n: TopN = 25,
    stored_costs: str | None = None,
) -> DataFrame:
    """Return the costliest statements, principals, tenants, source types and objects.

    A statement with a null value in a dimension is ranked individually under its id.
    """
    tables = MeteringTables(spark, source, dates)
    grouped_dimensions = [
        dimension for dimension in RANK_COLUMNS if dimension != "Statement Id"
    ]
    rank_keys = [
        _rank_key(dimension).alias(dimension) for dimension in grouped_dimensions
    ]
    totals = (
        statement_costs(tables, stored_costs)
        .unpivot("cost_usd", rank_keys, "dimension", "rank_key")
        .groupBy("dimension", "rank_key")
        .agg(F.sum("cost_usd").alias("cost_usd"), count("*").alias("statements"))
    )
    top_groups = get_top_n(
        totals, top_n, [desc("cost_usd"), "rank_key"], "cost_rank", within=["dimension"]
    )
    # Statement ids are unique, so no aggregation is needed and each task computes a local top N.
    top_statements = _get_top_ranked_statements(
        tables, stored_costs, ["statement_id", "cost_usd"], "Statement Id", top_n
    )
    return top_groups.select(
        "dimension", "rank_key", "cost_rank", "cost_usd", "statements"
    ).union(
        top_statements.selectExpr(
            "'Statement Id'", "statement_id", "cost_rank", "cost_usd", "1L"
        )
    )


def cost_by_group_key(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    time_level: TimeLevel = "DAY",
    stored_costs: str | None = None,
) -> DataFrame:
    """Aggregate cost over time by each of the seven group keys, so charts can switch between them.

    As on the statement page, only warehouses present in the change log are included.
    """
    tables = MeteringTables(spark, source, dates)
    group_keys = [col(column).alias(key) for key, column in GROUP_COLUMNS.items()]
    statements, add_costs = build_costing_plan(tables, stored_costs)
    # Few statements in an hour share all seven keys, so pre-aggregating would not help.
    return (
        add_costs(_join_selected_warehouses(statements, tables))
        .withColumn("time_agg_key", hour_or_day("hour_start", time_level))
        .unpivot(
            ["time_agg_key", "cost_usd"], group_keys, "group_key", "group_key_value"
        )
        .groupBy("group_key", "group_key_value", "time_agg_key")
        .agg(F.sum("cost_usd").alias("cost_usd"))
        .withColumn("time_agg_key", col("time_agg_key").cast("string"))
    )


def statement_data_bars(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    in_units: bool = False,
    stored_costs: str | None = None,
) -> DataFrame:
    """Render an HTML data bar for each statement, scaled between the minimum and maximum cost.

    If ``in_units`` is set, the bar shows attributed DBUs instead of dollars.
    """
    measure, colour = ("dbus", UNITS_COLOUR) if in_units else ("cost_usd", COST_COLOUR)
    costs = statement_costs(MeteringTables(spark, source, dates), stored_costs)
    return (
        with_extremes(materialize(costs.select("statement_id", measure)), measure)
        .withColumn("bar_html", data_bar(measure, colour))
        .withColumnsRenamed({"min_cost_usd": "min_usd", "max_cost_usd": "max_usd"})
    )


def _is_selected(
    workspace_ids: Selection, tenant_keys: Selection, statement_ids: Selection
) -> Column:
    return (
        matches_selection("workspace_id", workspace_ids)
        & matches_selection("tenant_key", tenant_keys)
        & matches_selection("statement_id", statement_ids)
    )


def _rank_key(dimension: RankDimension) -> Column:
    return coalesce(RANK_COLUMNS[dimension], "statement_id")


def _get_top_ranked_statements(
    tables: MeteringTables,
    stored_costs: str | None,
    columns: Sequence[str],
    dimension: RankDimension,
    top_n: TopN,
    predicate: Column | bool = True,
) -> DataFrame:
    """Return the statements for a dimension's costliest values, with each value's ``cost_rank``."""
    if RANK_COLUMNS.get(dimension, "statement_id") == "statement_id":
        statements, add_costs = build_costing_plan(
            tables, stored_costs, predicate, top_n
        )
        costs = add_costs(statements).select(*columns)
        return get_top_n(costs, top_n, [desc("cost_usd"), "statement_id"], "cost_rank")

    statements, add_costs = build_costing_plan(tables, stored_costs, predicate)
    keyed_statements = statements.withColumn("rank_key", _rank_key(dimension))
    top_keys = get_top_keys_by_cost(add_costs(keyed_statements), "rank_key", top_n)
    return add_costs(
        lookup_join(keyed_statements, top_keys, ["rank_key"], "inner")
    ).select(*columns, "cost_rank")


def _join_selected_warehouses(
    statements: DataFrame, tables: MeteringTables, warehouse_names: Selection = ALL
) -> DataFrame:
    """Inner join statements to the selected warehouses, adding the warehouse's name and status."""
    label_columns = ["warehouse_name_display", "wh_status"]
    warehouses = (
        get_latest_states(tables.warehouses)
        .filter(matches_selection("warehouse_name_display", warehouse_names))
        .select(*WAREHOUSE_KEY, *label_columns)
    )
    joined = lookup_join(statements, warehouses, WAREHOUSE_KEY, "inner")
    return joined.select(*statements.columns, *label_columns)
