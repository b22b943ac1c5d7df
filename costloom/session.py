"""Build a SparkSession tuned for these jobs. The jobs also run in any other session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The reports share many stages, so cache their generated code to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    # No session adds its own artifacts, and per-session class loaders slow down codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    local_cores: int | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``local_cores`` threads, or on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("costloom").config(map=_SPARK_CONF)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
        # In local mode, listing daily partitions on the driver is faster than launching a job.
        builder = builder.config(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", 1000
        )
    return builder.config(map=dict(extra_conf or {})).getOrCreate()
