"""Helpers to exercise large-input code paths with small test data."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from costloom.operators import joins
from costloom.sources import shared_folder


@contextmanager
def as_if_large() -> Iterator[Callable[[SparkSession], SparkSession]]:
    """Yield a factory for sessions that materialize intermediates, never broadcast and salt joins."""

    def new_session(spark: SparkSession) -> SparkSession:
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return session

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shared_folder, "ALWAYS_SMALL_BYTES", -1)
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield new_session
