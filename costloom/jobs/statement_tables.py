"""Materialize per-statement costs so that downstream reports do not have to recompute them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    sequence,
    when,
)

from costloom.functions.filters import is_warehouse_usage, on_days
from costloom.functions.times import truncate_to_period
from costloom.operators.allocation import (
    WAREHOUSE_HOUR_KEY,
    allocate_hourly_cost,
    compute_hourly_cost,
)
from costloom.operators.pricing import PRICE_KEY, PRICING_COLUMNS
from costloom.operators.series import get_value_range
from costloom.params import ALL, ALL_DATES, DateRange, Selection, resolve_billing_date
from costloom.plans.statements.costs import (
    ALL_COLUMNS,
    PUBLISHED_NAMES,
    STATEMENT_COLUMNS,
    WORK_COLUMNS,
    cost_per_query,
)
from costloom.sources.fingerprints import compute_fingerprints, row_hash
from costloom.sources.metering import MeteringTables, flatten_statements, flatten_usage
from costloom.sources.readers import Source
from costloom.sources.versioned import VersionedTable, open_table

_COST_COLUMN = PUBLISHED_NAMES["cost_usd"]
_REQUIRED_COLUMNS = ("statement_id", *WAREHOUSE_HOUR_KEY, "hour_cost_usd", "cost_usd")


def cost_per_query_table(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    dates: DateRange = ALL_DATES,
    warehouse_ids: Selection = ALL,
    mapped_on: date | None = None,
) -> DataFrame:
    """Overwrite the ``cost_per_query`` table and return a summary by day and warehouse.

    The previous version stays readable until the new one is complete. Pass the table's path as
    ``stored_costs`` to the statement reports to make them read it.
    """
    costs = cost_per_query(
        spark, source, dates=dates, warehouse_ids=warehouse_ids, mapped_on=mapped_on
    )
    # Partitioning by day would require a second shuffle of every column. Sorting files by day lets
    # reports skip irrelevant days using Parquet statistics instead.
    dated_costs = costs.withColumn(
        "query_date", truncate_to_period("start_time", "Day")
    )
    table = open_table(spark, target, "cost_per_query")
    table.replace(dated_costs.sortWithinPartitions("query_date"))
    return (
        table.read()
        .groupBy("query_date", "warehouse_id")
        .agg(
            count("*").alias("statements"),
            F.sum("compute_ms").alias("compute_ms"),
            F.sum(_COST_COLUMN).alias("cost_usd"),
            F.max(_COST_COLUMN).alias("max_statement_usd"),
        )
    )


def cost_per_query_refresh(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    first_load_through: date | None = None,
    all_columns: bool = False,
) -> DataFrame:
    """Incrementally refresh ``statement_costs`` and compare it with its previous version.

    A new table gets an initial load of the data available at the end of ``first_load_through``. If
    it is created with ``all_columns``, the statement reports can read it as ``stored_costs``.

    Only new or modified input files are scanned, and only days whose input changed are
    recomputed. Each statement is returned with its previous and current cost, marked as INSERTED,
    UPDATED (its hour's cost changed) or UNCHANGED. The refresh is idempotent: a rerun reads no
    usage or statements, writes nothing and returns the same rows.
    """
    tables = MeteringTables(spark, source)
    usage = tables.warehouse_usage
    statements = tables.warehouse_statements
    table = open_table(spark, target, "statement_costs", "query_date")
    hash_functions = {"billing_usage": _hash_usage, "query_history": _hash_statements}
    usage_fingerprints, statement_fingerprints = (
        compute_fingerprints(
            source, name, hash_fn, open_table(spark, table.path, f"{name}_files")
        )
        for name, hash_fn in hash_functions.items()
    )
    fingerprints = usage_fingerprints.union(statement_fingerprints)
    if not table.exists:
        cutoff_date = resolve_billing_date(first_load_through)
        _upsert_changed_days(
            table,
            usage.filter(col("ingestion_date") <= cutoff_date),
            tables.prices,
            statements.filter(col("query_date") <= cutoff_date),
            fingerprints.filter(col("arrival") <= cutoff_date),
            ALL_COLUMNS if all_columns else _REQUIRED_COLUMNS,
        )
    _upsert_changed_days(
        table, usage, tables.prices, statements, fingerprints, table.notes["columns"]
    )
    return _compare_with_previous_version(table)


def _upsert_changed_days(
    table: VersionedTable,
    usage: DataFrame,
    prices: DataFrame,
    statements: DataFrame,
    fingerprints: DataFrame,
    columns: Sequence[str],
) -> None:
    """Recompute and upsert statement costs for days whose input fingerprint has changed."""
    stored = table.notes.get("fingerprints", {})
    current = _compute_daily_fingerprints(fingerprints, prices)
    changed = sorted(
        day for day in stored | current if stored.get(day) != current.get(day)
    )
    if table.exists and not changed:
        return

    days = {date.fromisoformat(day) for day in changed}
    hourly_costs = compute_hourly_cost(
        usage.filter(on_days("usage_end_time", days)), prices
    )
    costs = allocate_hourly_cost(
        statements.filter(on_days("start_time", days)), hourly_costs
    )
    updates = costs.select(*columns, "query_date").withColumnsRenamed(PUBLISHED_NAMES)
    table.replace_days(
        updates, days, columns=columns, fingerprints=current, changed_days=changed
    )


def _hash_usage(billing_usage: DataFrame) -> DataFrame:
    new_cols = {
        "day": truncate_to_period("usage_end_time", "Day"),
        "arrival": col("ingestion_date"),
        "hash": row_hash(["warehouse_id", *PRICING_COLUMNS]),
    }
    return (
        flatten_usage(billing_usage).filter(is_warehouse_usage()).withColumns(new_cols)
    )


def _hash_statements(query_history: DataFrame) -> DataFrame:
    day = col("query_date")
    new_cols = {
        "day": day,
        "arrival": day,
        "hash": row_hash(STATEMENT_COLUMNS + WORK_COLUMNS),
    }
    return (
        flatten_statements(query_history)
        .dropna(subset="warehouse_id")
        .withColumns(new_cols)
    )


def _compute_daily_fingerprints(
    fingerprints: DataFrame, prices: DataFrame
) -> dict[str, str]:
    """Sum the hashes of each day's fact rows and of the price intervals clipped to that day."""
    day_range = get_value_range(fingerprints, "day")
    first_day = greatest(
        truncate_to_period("price_start_time", "Day"), day_range["first"]
    )
    last_day = least(truncate_to_period("price_end_time", "Day"), day_range["last"])
    boundaries = [
        when(truncate_to_period(column, "Day") == col("day"), col(column))
        for column in ("price_start_time", "price_end_time")
    ]
    price_hashes = (
        prices.withColumns({"first": first_day, "last": last_day})
        .filter(day_range["last"].isNotNull() & (col("first") <= col("last")))
        .withColumn("day", explode(sequence("first", "last")))
        .select("day", row_hash([*PRICE_KEY, "unit_price", *boundaries]))
    )
    daily_hashes = (
        fingerprints.select("day", "hash")
        .union(price_hashes)
        .groupBy("day")
        .sum("hash")
    )
    return {day.isoformat(): str(hash_sum) for day, hash_sum in daily_hashes.collect()}


def _compare_with_previous_version(table: VersionedTable) -> DataFrame:
    """Compare the table with its previous version, joining only the days that changed."""
    changed = table.notes["changed_days"] if table.version > 1 else []
    days = {date.fromisoformat(day) for day in changed}
    columns = ["statement_id", "query_date", f"{_COST_COLUMN} AS cost_usd"]
    previous_cost = f"{_COST_COLUMN} AS previous_usd"
    previous = table.read(days, version=max(table.version - 1, 1)).selectExpr(
        "statement_id", previous_cost, "hour_cost_usd AS previous_hour_usd"
    )
    change_type = (
        when(isnull("previous_usd"), "INSERTED")
        .when(col("previous_hour_usd") != col("hour_cost_usd"), "UPDATED")
        .otherwise("UNCHANGED")
    )
    diff = (
        table.read(days)
        .join(previous, "statement_id", "left")
        .withColumn("change", change_type)
    )
    unchanged = table.read(table.days - days).selectExpr(
        *columns, previous_cost, "'UNCHANGED' AS change"
    )
    return diff.selectExpr(*columns, "previous_usd", "change").unionByName(unchanged)
