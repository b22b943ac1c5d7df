from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from costloom import params
from costloom.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.scale import as_if_large
from tests.support.settings import TODAY
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session(os.cpu_count(), settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session", autouse=True)
def stopped_clock() -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(params, "today", lambda: TODAY)
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to three months of realistic metering data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small tables with many nulls, duplicates, ties and boundary cases, and return their path."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def source_of(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes rows as a source. Other tables are empty; the unit price is $1."""
    counter = count()
    return lambda **tables: write_tables(tmp_path / f"source{next(counter)}", **tables)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def large(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield a Spark session that treats every input as large."""
    with as_if_large() as new_session:
        yield new_session(spark)
