"""Tables maintained incrementally from the warehouse configuration and activity streams."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from costloom.functions.times import interval
from costloom.operators.changes import latest
from costloom.operators.intervals import merge_sessions, statements_to_sessions
from costloom.operators.joins import lookup_join
from costloom.operators.warehouses import WAREHOUSE_KEY, get_state_history
from costloom.sources.readers import Source, read_stream
from costloom.sources.shared_folder import materialize_if_large, materialize
from costloom.sources.versioned import VersionedTable, open_table
from costloom.streaming.revisions import read_current_rows, upsert_rows
from costloom.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream
from costloom.streaming.statements import read_warehouse_statement_stream


def stream_warehouse_snapshot(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Keep ``warehouse_snapshot`` current: the latest state of every warehouse, deleted or not.

    A change that arrives late never replaces a newer one.
    """
    table = open_table(spark, target, "warehouse_snapshot")
    get_latest_state = partial(latest, keys=WAREHOUSE_KEY, order=["change_time"])

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(batch_df, get_latest_state, batch_id=batch_id)

    changes_df = get_state_history(
        read_stream(spark, source, "warehouses", pace.files_per_batch)
    )
    return run_stream(table, changes_df, upsert_batch, pace)


def stream_warehouse_sessions(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
    gap_minutes: int = 10,
) -> DataFrame:
    """Keep ``warehouse_sessions`` current: the busy stretches between which a warehouse could stop.

    A session ends when nothing has run for more than ``gap_minutes``. A late statement may extend
    a stored session or join several into one. A batch writes only the sessions that it changes.
    """
    table = open_table(spark, target, "warehouse_sessions", "end_date")
    gap = timedelta(minutes=gap_minutes)
    keys = ["warehouse_id", "session_start", "end_date"]

    def sessionize(intervals_df: DataFrame) -> DataFrame:
        sessions_df = merge_sessions(
            intervals_df.drop("end_date"), ["warehouse_id"], gap
        )
        return sessions_df.withColumn("end_date", col("session_end").cast("date"))

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.exists:
            upsert_rows(table, sessionize(batch_df), keys, batch_id=batch_id)
            return
        incoming_df = materialize(sessionize(batch_df).withColumn("arrivals", lit(1)))
        adjacent_df = _read_adjacent_sessions(table, incoming_df, gap)
        sessions_df = materialize(
            sessionize(incoming_df.unionByName(adjacent_df, allowMissingColumns=True))
        )
        superseded_df = adjacent_df.join(
            sessions_df.filter("arrivals IS NULL"), keys, "left_anti"
        )
        changed_df = sessions_df.filter("arrivals > 0").drop("arrivals")
        upsert_rows(table, changed_df, keys, superseded_df, batch_id=batch_id)

    intervals_df = statements_to_sessions(
        read_warehouse_statement_stream(spark, source, pace)
    )
    return run_stream(table, intervals_df, upsert_batch, pace).drop("end_date")


def _read_adjacent_sessions(
    table: VersionedTable, incoming_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Read existing sessions within ``gap`` of the time range of each warehouse's incoming sessions."""
    bounds_df = incoming_df.groupBy("warehouse_id").agg(
        (F.min("session_start") - interval(gap)).alias("reach_from"),
        (F.max("session_end") + interval(gap)).alias("reach_to"),
    )
    earliest = bounds_df.agg(F.min("reach_from")).first()[0]
    days = {day for day in table.days if earliest and day >= earliest.date()}
    stored_df = read_current_rows(table, days, bounds_df.select("warehouse_id"))
    overlaps = expr("session_end >= reach_from AND session_start <= reach_to")
    return materialize_if_large(
        lookup_join(stored_df, bounds_df, ["warehouse_id"], "left_semi", where=overlaps)
    )
