"""Directory listing, small text file I/O and size estimates on any Spark-supported file system.

PySpark has no API for these operations, so this is the only module that calls into the JVM.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# Heuristic ratio of shuffle size to columnar input file size.
SHUFFLED_BYTES_PER_INPUT_BYTE = 4


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. Paths passed to methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._as_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._as_path(str(path)).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden entry names in ``folder``, or [] if it does not exist."""
        path = self._locate(folder)
        if not self._files.exists(path):
            return []
        names = (entry.getPath().getName() for entry in self._files.listStatus(path))
        return sorted(name for name in names if not name.startswith((".", "_")))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._locate(name))

    def mounted_path(self) -> Path | None:
        """Return the directory's local path, or None if it is only accessible through Hadoop."""
        uri = self._files.makeQualified(self._as_path(str(self._path))).toUri()
        return Path(uri.getPath()) if uri.getScheme() == "file" else None

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._locate(name)
        temp_path = self._as_path(target_path.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self._path}/{name} was created by another writer")

    def create_scratch(self) -> str:
        """Create a uniquely named scratch subdirectory that is deleted on application exit."""
        name = f"scratch-{uuid.uuid4().hex}"
        self._files.mkdirs(self._locate(name))
        self._files.deleteOnExit(self._locate(name))
        return f"{self._path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory created by this run."""
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._as_path(f"{self._path}/{name}")


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the inputs to ``df``. Unknown sizes are treated as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaves.apply(index).computeStats().sizeInBytes()
        for index in range(leaves.size())
    )
    return sum(int(str(size)) for size in sizes)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jconf.autoBroadcastJoinThreshold()


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate the task count for a full shuffle of ``df`` after AQE coalesces partitions."""
    spark = df.sparkSession
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    bytes_per_task = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    tasks_by_size = (
        estimate_input_bytes(df) * SHUFFLED_BYTES_PER_INPUT_BYTE // bytes_per_task + 1
    )
    target_tasks = max(tasks_by_size, spark.sparkContext.defaultParallelism)
    return min(target_tasks, spark._jconf.numShufflePartitions())
