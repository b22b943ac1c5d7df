"""Read and write Parquet partitioned by a high-cardinality key, such as a tenant.

Most partitions hold few rows, so creating and listing their directories dominates the cost.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract, xxhash64
from pyspark.sql.types import StructType

from costloom.sources.files import HadoopFolder

# Compression codecs that have the same name in Spark and Arrow.
ARROW_CODECS = ("snappy", "gzip", "zstd")

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS_PER_CORE = 4

RecordBatches = Iterator[pa.RecordBatch]


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` to the new directory ``path`` with the layout of ``partitionBy(partition_col)``.

    Partition values must consist of ASCII letters, digits, "-" and "_". Each Spark partition of
    ``df`` writes one file per value that it contains.

    On a local or mounted disk, Hadoop without its native library spawns a ``chmod`` process for
    every directory, file and checksum file. On such disks, tasks write with Arrow instead.
    """
    spark = df.sparkSession
    root = HadoopFolder(spark, path).mounted_path()
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    if root is None or codec not in ARROW_CODECS:
        df.write.partitionBy(partition_col).parquet(path)
        return
    root.mkdir(parents=True)
    # Sort by hash first, because values with a common prefix are slow to compare.
    sorted_df = df.sortWithinPartitions(xxhash64(partition_col), partition_col)
    sorted_df.mapInArrow(
        _make_partition_writer(root, partition_col, codec), "nothing int"
    ).collect()
    (root / "_SUCCESS").touch()


def read_partitioned(
    spark: SparkSession, paths: Sequence[str], schema: StructType, partition_col: str
) -> DataFrame:
    """Read the output of :func:`write_partitioned`. Filters on ``partition_col`` prune files.

    By default, Spark starts one listing task per directory, and partition discovery is quadratic
    in the number of partitions. Instead, this uses a few listing tasks per core and extracts the
    partition value from each file's path.
    """
    file_schema = StructType([field for field in schema if field.name != partition_col])
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    max_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_PARALLELISM_KEY, min(int(original_parallelism), max_tasks))
    try:
        df = spark.read.schema(file_schema).parquet(*paths, recursiveFileLookup=True)
    finally:
        spark.conf.set(LISTING_PARALLELISM_KEY, original_parallelism)
    partition_value = regexp_extract("_metadata.file_path", "=([^/=]+)/[^/]+$", 1)
    return df.withColumn(partition_col, partition_value).select(schema.names)


def _make_partition_writer(
    root: Path, partition_col: str, codec: str
) -> Callable[[RecordBatches], RecordBatches]:
    """Build a ``mapInArrow`` function that writes one Parquet file per partition value.

    Nested functions are serialized with the task, so executors do not need this package installed.
    """

    def split_by_value(batches: RecordBatches) -> Iterator[tuple[str, pa.RecordBatch]]:
        for batch in batches:
            encoded = pc.run_end_encode(batch[partition_col])
            data_batch = batch.drop_columns(partition_col)
            run_ends = encoded.run_ends.to_pylist()
            for value, start, end in zip(
                encoded.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield value, data_batch.slice(start, end - start)

    def write_partition(batches: RecordBatches) -> RecordBatches:
        task_context = TaskContext.get()
        # Files are renamed atomically and named by partition ID, so task retries add no duplicates.
        temp_path = root / f"_draft-{task_context.taskAttemptId()}"
        file_name = f"part-{task_context.partitionId():05d}.{codec}.parquet"
        options = {
            "compression": codec,
            "write_page_checksum": True,
            "store_schema": False,
        }
        for value, group in groupby(split_by_value(batches), itemgetter(0)):
            if not re.fullmatch("[A-Za-z0-9_-]+", value or ""):
                raise ValueError(f"{value!r} cannot name a folder")
            _, first_batch = next(group)
            with temp_path.open("wb") as sink, pq.ParquetWriter(
                sink, first_batch.schema, **options
            ) as writer:
                writer.write_batch(first_batch)
                for _, batch in group:
                    writer.write_batch(batch)
            partition_dir = root / f"{partition_col}={value}"
            partition_dir.mkdir(exist_ok=True)
            temp_path.replace(partition_dir / file_name)
        return iter(())

    return write_partition
