"""Streaming jobs that combine statements and usage, which may arrive in either order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from costloom.functions.money import QUANTITY_TYPE
from costloom.functions.times import truncate_to_period
from costloom.operators.allocation import WAREHOUSE_HOUR_KEY, orphans, with_shares
from costloom.operators.pricing import compute_charges
from costloom.sources.metering import MeteringTables, flatten_statements
from costloom.sources.readers import Source, read_stream
from costloom.sources.shared_folder import materialize
from costloom.sources.versioned import collect_distinct_days, open_table
from costloom.streaming.revisions import read_current_rows, upsert_rows
from costloom.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    is_batch_applied,
)
from costloom.streaming.usage import HOUR_KEY, add_up, read_warehouse_usage_stream


def stream_cost_per_query(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep ``live_statement_costs`` current as more of an hour's usage or statements arrive.

    Running totals per warehouse-hour are kept beside the statements. A batch adds to them, and then
    writes the statements of just those hours again. Statements whose hour has not been billed yet
    wait in the table with a null cost and are not returned.
    """
    table = open_table(spark, target, "live_statement_costs", "day")
    hours_table = open_table(spark, table.path, "hours", "day")
    statement_columns = [
        "statement_id",
        *WAREHOUSE_HOUR_KEY,
        "tenant_key",
        "compute_ms",
        "day",
    ]

    def allocate_costs(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(hours_table, batch_id):
            totals_df = add_up(
                _compute_hourly_increments(
                    batch_df, MeteringTables(spark, source).prices
                ),
                HOUR_KEY,
            )
            if hours_table.exists:
                increments_df = materialize(totals_df)
                previous_df = read_current_rows(
                    hours_table,
                    collect_distinct_days(increments_df, "day"),
                    increments_df.select(WAREHOUSE_HOUR_KEY),
                )
                totals_df = add_up(increments_df.unionByName(previous_df), HOUR_KEY)
            upsert_rows(hours_table, totals_df, HOUR_KEY, batch_id=batch_id)

        updated_hours_df = hours_table.read_last_write()
        statements_df = _filter_statements(batch_df).select(statement_columns)
        if table.exists:
            existing_df = read_current_rows(
                table,
                hours_table.days_last_written,
                updated_hours_df.select(WAREHOUSE_HOUR_KEY),
            )
            statements_df = statements_df.union(existing_df.select(statement_columns))
        cost = when(isnotnull("hour_cost_usd"), col("cost_usd")).alias("cost_usd")
        allocated_df = with_shares(
            statements_df, updated_hours_df.drop("day"), "left"
        ).select(*statement_columns, cost)
        upsert_rows(table, allocated_df, HOUR_KEY, batch_id=batch_id)

    costs_df = run_stream(
        table,
        _read_combined_stream(spark, source, pace),
        allocate_costs,
        pace,
        hours_table,
    )
    return costs_df.filter("cost_usd IS NOT NULL").selectExpr(
        "statement_id",
        "warehouse_id",
        "hour_start AS query_start_hour",
        "tenant_key",
        "cost_usd",
    )


def stream_orphaned_queries(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``open_orphans``, the statements whose warehouse-hour has not been billed.

    A statement is removed as soon as any usage for its hour arrives. A side table tracks the billed
    hours, so a statement that arrives after its usage is never listed.
    """
    table = open_table(spark, target, "open_orphans", "day")
    hours_table = open_table(spark, table.path, "hours", "day")

    def update_orphans(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(hours_table, batch_id):
            usage_counts_df = batch_df.selectExpr(
                *HOUR_KEY, "bigint(statement_id IS NULL) AS usage_rows"
            )
            hours_table.merge(
                usage_counts_df, partial(add_up, keys=HOUR_KEY), batch_id=batch_id
            )
        updated_days = hours_table.days_last_written
        filter_unbilled = partial(
            orphans, hours=hours_table.read(updated_days).filter("usage_rows > 0")
        )
        table.merge(
            _filter_statements(batch_df),
            filter_unbilled,
            updated_days,
            batch_id=batch_id,
        )

    combined_df = _read_combined_stream(spark, source, pace)
    stream_df = combined_df.select(
        "statement_id", *WAREHOUSE_HOUR_KEY, "compute_ms", "day"
    )
    return run_stream(table, stream_df, update_orphans, pace, hours_table).selectExpr(
        "statement_id", "warehouse_id", "hour_start AS query_start_hour", "compute_ms"
    )


def read_warehouse_statement_stream(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    """Read a stream of the statements that ran on a warehouse."""
    history_df = read_stream(spark, source, "query_history", pace.files_per_batch)
    return flatten_statements(history_df).filter("warehouse_id IS NOT NULL")


def _read_combined_stream(
    spark: SparkSession, source: Source, pace: TriggerConfig
) -> DataFrame:
    """Union the statement and usage streams so that a single batch ID covers both."""
    statements_df = read_warehouse_statement_stream(spark, source, pace).select(
        "statement_id", *WAREHOUSE_HOUR_KEY, "tenant_key", "compute_ms"
    )
    usage_df = read_warehouse_usage_stream(spark, source, pace)
    combined_df = statements_df.unionByName(usage_df, allowMissingColumns=True)
    return combined_df.withColumn("day", truncate_to_period("hour_start", "Day"))


def _filter_statements(combined_df: DataFrame) -> DataFrame:
    return combined_df.filter("statement_id IS NOT NULL")


def _compute_hourly_increments(
    combined_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Compute each row's contribution to its hour: cost for usage, compute time for statements."""
    return compute_charges(combined_df, prices_df).selectExpr(
        *HOUR_KEY,
        "cost_usd AS hour_cost_usd",
        f"CAST(usage_quantity AS {QUANTITY_TYPE}) AS hour_dbus",
        "compute_ms AS total_compute_ms_in_hour",
        "bigint(statement_id IS NOT NULL) AS rows_in_hour",
    )
