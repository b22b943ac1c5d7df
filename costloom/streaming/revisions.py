"""Merge-on-read result tables, where each batch appends only the rows that it changes."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from costloom.operators.joins import lookup_join
from costloom.sources.shared_folder import materialize_if_large
from costloom.sources.versioned import VersionedTable

# A date partition with more writes than this is compacted into a single write.
MAX_WRITES_PER_DAY = 16


def read_current_rows(
    table: VersionedTable,
    days: Collection[date] | None = None,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Read any stream's table, excluding rows superseded or deleted by :func:`upsert_rows`.

    Optionally filter to ``days`` and, for upserted tables, to the key values in ``keys_df``.
    """
    if "keys" not in table.notes:
        return table.read(days)
    days = table.days if days is None else set(days)
    revised_days = table.days_with_writes_over(1) & days

    def read_partitions(partition_days: set[date]) -> DataFrame:
        df = table.read(partition_days)
        return (
            df
            if keys_df is None
            else lookup_join(df, keys_df, keys_df.columns, "left_semi")
        )

    current_df = read_partitions(days - revised_days)
    if revised_days:
        keys = table.notes["keys"]
        revised_df = read_partitions(revised_days)
        latest_revisions_df = materialize_if_large(
            revised_df.groupBy(*keys).agg(F.max("revision").alias("revision"))
        )
        current_df = current_df.unionByName(
            lookup_join(
                revised_df, latest_revisions_df, [*keys, "revision"], "left_semi"
            )
        )
    return current_df.filter("NOT is_removed").select(table.notes["columns"])


def upsert_rows(
    table: VersionedTable,
    df: DataFrame,
    keys: Sequence[str],
    deletes_df: DataFrame | None = None,
    **notes: Any,
) -> None:
    """Upsert ``df`` on ``keys`` by appending a new revision, with tombstones for ``deletes_df``.

    ``keys`` must include the table's date partition column.
    """
    if days_to_compact := table.days_with_writes_over(MAX_WRITES_PER_DAY):
        table.replace_days(
            _with_revision_columns(
                table, read_current_rows(table, days_to_compact), False
            ),
            days_to_compact,
        )
    changes_df = _with_revision_columns(table, df, False)
    if deletes_df is not None:
        changes_df = changes_df.unionByName(
            _with_revision_columns(table, deletes_df, True)
        )
    table.append(changes_df, keys=keys, columns=df.columns, **notes)


def _with_revision_columns(
    table: VersionedTable, df: DataFrame, is_removed: bool
) -> DataFrame:
    return df.withColumns(
        {"revision": lit(table.version), "is_removed": lit(is_removed)}
    )
