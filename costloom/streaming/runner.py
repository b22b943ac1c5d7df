"""Write a stream to versioned tables, applying each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from costloom.sources.versioned import VersionedTable
from costloom.streaming.revisions import read_current_rows


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and retention settings for a stream.

    ``every`` is the trigger interval, such as "15 minutes". Without it, the stream processes the
    available data and stops, which suits scheduled jobs. ``files_per_batch`` splits a backlog into
    several batches. With ``keep_versions``, a run deletes the files that it wrote once they have
    been superseded for that many versions, so readers must finish within that window.
    """

    every: str | None = None
    files_per_batch: int | None = None
    keep_versions: int | None = None


AVAILABLE_NOW = TriggerConfig()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether this or a later ``batch_id`` has been committed to the table."""
    return "batch_id" in table.notes and batch_id <= table.notes["batch_id"]


def run_stream(
    table: VersionedTable,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_config: TriggerConfig,
    *side_tables: VersionedTable,
) -> DataFrame:
    """Run ``process_batch`` on each unapplied micro-batch, then return the table's current rows.

    ``process_batch`` must write to any ``side_tables`` first and then to ``table``, recording the
    ``batch_id`` in the notes. This keeps writes idempotent when Spark replays an uncommitted batch.
    The checkpoint is stored inside the table's directory, so the two cannot be separated.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        if not is_batch_applied(table, batch_id):
            process_batch(batch_df, batch_id)
        if trigger_config.keep_versions is not None:
            for output_table in (table, *side_tables):
                output_table.expire(trigger_config.keep_versions)

    trigger_options = (
        {"processingTime": trigger_config.every}
        if trigger_config.every
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(process_batch_once)
        .option("checkpointLocation", f"{table.path}/progress")
        .trigger(**trigger_options)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        # No input has arrived yet. Process an empty batch to create the table with its schema.
        process_batch(table.spark.createDataFrame([], stream_df.schema), -1)
    return read_current_rows(table)
