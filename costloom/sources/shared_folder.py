"""Intermediate results in the folder that all executors can reach, ``spark.checkpoint.dir``."""

from __future__ import annotations

import logging
import tempfile

from pyspark.sql import DataFrame, SparkSession

from costloom.sources.files import (
    HadoopFolder,
    get_broadcast_threshold,
    estimate_input_bytes,
)

logger = logging.getLogger(__name__)

# Inputs up to this size (price lists, top-N lists) are small regardless of the broadcast threshold.
ALWAYS_SMALL_BYTES = 64 * 1024

# Each row group is read by one task, so small row groups keep reads parallel even with few files.
ROW_GROUP_BYTES = 4 * 1024 * 1024


def shared_folder(spark: SparkSession) -> str:
    """Return the library's checkpoint subdirectory. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="costloom-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/costloom"


def new_folder(spark: SparkSession) -> str:
    """Create a scratch directory for a trial run with no target, kept until the application ends."""
    scratch_dir = _create_scratch_folder(spark)
    logger.info(
        "no target was given; tables go to %s until the application ends", scratch_dir
    )
    return scratch_dir


def is_small(df: DataFrame) -> bool:
    """Return whether the total input file size of ``df`` is within the broadcast threshold."""
    return estimate_input_bytes(df) <= max(
        get_broadcast_threshold(df.sparkSession), ALWAYS_SMALL_BYTES
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory and read it back, so that it survives executor loss.

    Unlike a checkpoint, Parquet supports column pruning and has a known size. The files are kept
    until the application ends.
    """
    spark = df.sparkSession
    path = f"{_create_scratch_folder(spark)}/rows"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` unless its input is small enough that recomputing it is cheaper.

    Use this for results that are read several times, or whose size affects join planning.
    """
    return df if is_small(df) else materialize(df)


def _create_scratch_folder(spark: SparkSession) -> str:
    return HadoopFolder(spark, shared_folder(spark)).create_scratch()
