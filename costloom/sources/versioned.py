"""Versioned Parquet result tables with atomic commits.

Overwriting a Parquet directory in place corrupts it if the job fails midway. Instead, each write
goes to a new directory under ``data/`` and is committed by creating a numbered manifest under
``versions/`` that lists the table's current directories. Writes delete nothing, so readers of an
earlier version are unaffected and a job may read the table that it is overwriting.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Container
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from costloom.sources.files import HadoopFolder, estimate_shuffle_tasks
from costloom.sources.keyed_folders import read_partitioned, write_partitioned
from costloom.sources.shared_folder import is_small, new_folder


class VersionedTable:
    """A table at ``path``, optionally partitioned by a non-null column, usually a date.

    An instance is pinned to the version that it opened or last wrote. If another writer has since
    committed a version, writing raises ``FileExistsError`` instead of overwriting that change.

    Every write method accepts ``notes``: small JSON metadata values, such as input offsets, that
    are committed atomically with the data.

    A ``keyed`` table is partitioned by a high-cardinality string key instead of by day; see
    :func:`write_partitioned`. Its manifests list write directories, not individual partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        keyed: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self._folder = HadoopFolder(spark, path)
        self._own_writes: set[str] = set()
        self._state = {
            "version": 0,
            "partition_by": partition_by,
            "folders": [],
            "notes": {},
        }
        if version_files := self._folder.names("versions"):
            self._state = self._load(int(version_files[-1].removesuffix(".json")))
        if partition_by not in (None, self.partition_by):
            raise ValueError(
                f"{path} is divided by {self.partition_by}, not by {partition_by}"
            )
        if keyed:
            self._state["keyed"] = True

    @property
    def version(self) -> int:
        return self._state["version"]

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._state["notes"]

    @property
    def partition_by(self) -> str | None:
        return self._state["partition_by"]

    @property
    def keyed(self) -> bool:
        return self._state.get("keyed", False)

    @property
    def last_write(self) -> str:
        """The latest write's path. After :meth:`replace`, it holds the table as plain Parquet."""
        return f"{self.path}/{self._state['write']}"

    @property
    def days(self) -> set[date]:
        """The dates of all non-empty partitions."""
        return {_parse_partition_date(folder) for folder in self._state["folders"]}

    @property
    def days_last_written(self) -> set[date]:
        """The partition dates in the latest write."""
        return {
            _parse_partition_date(folder)
            for folder in self._folders_in(self._state["write"])
        }

    def read(
        self, days: Container[date] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to ``days`` or as of an earlier ``version``."""
        if not self.exists:
            raise FileNotFoundError(f"no table at {self.path}")
        manifest = self._state if version is None else self._load(version)
        folders = [
            name
            for name in manifest["folders"]
            if days is None or _parse_partition_date(name) in days
        ]
        return self._read(folders, manifest["schema"])

    def read_last_write(self) -> DataFrame:
        """Read the rows added by the latest write."""
        return self._read(
            self._entries_for(self._state["write"]), self._state["schema"]
        )

    def days_with_writes_over(self, threshold: int) -> set[date]:
        """Return the partition dates whose rows span more than ``threshold`` writes."""
        write_counts = Counter(map(_parse_partition_date, self._state["folders"]))
        return {day for day in write_counts if write_counts[day] > threshold}

    def replace(self, df: DataFrame, *, gathered: bool = False, **notes: Any) -> None:
        """Overwrite the table with ``df``.

        Set ``gathered`` to skip the shuffle if ``df`` is already partitioned by day.
        """
        self._publish(df, [], notes, gathered)

    def append(self, df: DataFrame, **notes: Any) -> None:
        """Append ``df``, creating the table if it does not exist."""
        self._publish(df, self._state["folders"], notes)

    def replace_days(
        self,
        df: DataFrame,
        days: Container[date],
        *,
        gathered: bool = False,
        **notes: Any,
    ) -> None:
        """Drop the partitions for ``days`` and append ``df``. Other partitions are not rewritten."""
        retained_folders = [
            folder
            for folder in self._state["folders"]
            if _parse_partition_date(folder) not in days
        ]
        self._publish(df, retained_folders, notes, gathered)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        days: Container[date] | None = None,
        *,
        key: str | None = None,
        **notes: Any,
    ) -> None:
        """Upsert ``df`` by applying ``merge_fn`` to the union of the existing and new rows.

        Only the partitions present in ``df`` are read and rewritten. If ``days`` is given, it is
        used instead and must include those partitions.

        If ``merge_fn`` groups by day and a high-cardinality column, pass that column as ``key``.
        The rows are then repartitioned before merging, and the write reuses that shuffle. All rows
        for a key and day go to one task, so pre-aggregate skewed keys.
        """
        gathered = bool(key and self.partition_by)

        def apply_merge(union_df: DataFrame) -> DataFrame:
            return merge_fn(self._gathered(union_df, key) if gathered else union_df)

        if not self.exists:
            self.replace(apply_merge(df), gathered=gathered, **notes)
        elif not self.partition_by:
            self.replace(apply_merge(self.read().unionByName(df)), **notes)
        else:
            days = (
                collect_distinct_days(df, self.partition_by) if days is None else days
            )
            existing_df = self.read(days).select(df.columns)
            self.replace_days(
                apply_merge(existing_df.unionByName(df)),
                days,
                gathered=gathered,
                **notes,
            )

    def expire(self, keep_versions: int) -> None:
        """Delete this instance's writes that the last ``keep_versions`` versions do not reference.

        This bounds the storage used by a long-running stream. Writes from earlier runs are never
        deleted; see :meth:`unused_folders`.
        """
        if keep_versions < 1:
            raise ValueError("the current version has to be kept")
        retained_versions = range(
            max(self.version - keep_versions, 0) + 1, self.version + 1
        )
        folders = (
            folder
            for version in retained_versions
            for folder in self._load(version)["folders"]
        )
        referenced_writes = {"/".join(folder.split("/")[:2]) for folder in folders}
        for write_dir in self._own_writes - referenced_writes:
            self._folder.remove(write_dir)
        self._own_writes &= referenced_writes

    def unused_folders(self) -> list[str]:
        """List the paths of superseded or uncommitted writes, for cleanup by a retention policy."""
        referenced_folders = set(self._state["folders"])
        return [
            f"{self.path}/{folder}"
            for write_name in self._folder.names("data")
            if f"data/{write_name}" not in referenced_folders
            for folder in self._folders_in(f"data/{write_name}")
            if folder not in referenced_folders
        ]

    def _publish(
        self,
        df: DataFrame,
        retained_folders: list[str],
        notes: dict[str, Any],
        gathered: bool = False,
    ) -> None:
        write_dir = f"data/write=w{uuid.uuid4().hex}"
        self._write(df, f"{self.path}/{write_dir}", gathered)
        manifest = self._state | {
            "version": self.version + 1,
            "schema": df.schema.jsonValue(),
            "write": write_dir,
            "folders": retained_folders + self._entries_for(write_dir),
            "notes": self.notes | notes,
        }
        self._folder.create_text(
            _version_file(manifest["version"]), json.dumps(manifest)
        )
        self._state = manifest
        self._own_writes.add(write_dir)

    def _read(self, folders: list[str], schema_json: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(schema_json)
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        paths = [f"{self.path}/{name}" for name in folders]
        if self.keyed:
            return read_partitioned(self.spark, paths, schema, self.partition_by)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        return reader.parquet(*paths).select(schema.names)

    def _write(self, df: DataFrame, path: str, gathered: bool) -> None:
        if not self.partition_by:
            df.write.parquet(path)
        elif self.keyed:
            write_partitioned(self._gathered(df), path, self.partition_by)
        else:
            df = df if gathered else self._gathered(df)
            df.write.partitionBy(self.partition_by).parquet(path)

    def _gathered(self, df: DataFrame, key: str | None = None) -> DataFrame:
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        # However, it would send a small table to a single task, which writes its files serially.
        if is_small(df):
            num_cores = self.spark.sparkContext.defaultParallelism
            return df.repartition(num_cores, self.partition_by)
        if key:
            # Range partitioning also splits a large day, but keeps each key's rows together. The
            # ranges are uneven, so use twice the estimated number of shuffle tasks.
            return df.repartitionByRange(
                2 * estimate_shuffle_tasks(df), self.partition_by, key
            )
        return df.hint("rebalance", self.partition_by)

    def _load(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(_version_file(version)))

    def _entries_for(self, write_dir: str) -> list[str]:
        return [write_dir] if self.keyed else self._folders_in(write_dir)

    def _folders_in(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in self._folder.names(write_dir)]


def open_table(
    spark: SparkSession,
    target: str | None,
    name: str,
    partition_by: str | None = None,
    keyed: bool = False,
) -> VersionedTable:
    """Open the table ``name`` under ``target``, or in a new scratch directory if none is given."""
    return VersionedTable(
        spark, f"{target or new_folder(spark)}/{name}", partition_by, keyed
    )


def collect_distinct_days(df: DataFrame, date_col: str) -> set[date]:
    """Collect the distinct dates in ``date_col``: at most one per day, regardless of row count."""
    return {row[date_col] for row in df.select(date_col).distinct().collect()}


def _version_file(version: int) -> str:
    return f"versions/{version:012d}.json"


def _parse_partition_date(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])
