"""Tests for tables partitioned by a high-cardinality key, with one directory per value."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from costloom import VersionedTable
from costloom.sources.keyed_folders import (
    LISTING_PARALLELISM_KEY,
    _make_partition_writer,
)
from tests.support.compare import assert_rows_equal

ROWS = [("a", 1), ("b", 2), ("a", None), ("007", 4)]


def make_keyed_df(spark, rows=ROWS):
    names, values = zip(*rows)
    columns = {
        "name": pa.array(names, pa.string()),
        "value": pa.array(values, pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))


def write_keyed_table(spark, path, df):
    VersionedTable(spark, path, "name", keyed=True).replace(df)
    return VersionedTable(spark, path)


@pytest.mark.parametrize(
    "form", ["{}/t", "file://{}/a b%20=é", "viewfs://keyed/store/t"]
)
def test_keyed_table_round_trips_on_any_file_system(spark, tmp_path, form):
    mount_key = "fs.viewfs.mounttable.keyed.link./store"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    original_parallelism = spark.conf.get(LISTING_PARALLELISM_KEY)
    table = write_keyed_table(spark, form.format(tmp_path), make_keyed_df(spark))

    assert_rows_equal(table.read(), ROWS)
    assert_rows_equal(table.read_last_write(), ROWS)
    assert_rows_equal(
        spark.read.parquet(table.last_write).select("name", "value"), ROWS
    )
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert spark.conf.get(LISTING_PARALLELISM_KEY) == original_parallelism


@pytest.mark.parametrize("codec", ["ZSTD", "UNCOMPRESSED"])
def test_files_use_session_compression_codec(spark, target, codec):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.compression.codec", codec)
    assert_rows_equal(
        write_keyed_table(session, target, make_keyed_df(session)).read(), ROWS
    )
    row_groups = [
        pq.read_metadata(file).row_group(0) for file in Path(target).rglob("*.parquet")
    ]
    assert {group.column(0).compression for group in row_groups} == {codec}


def test_hot_key_is_split_across_tasks_without_losing_rows(large, target):
    large.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    large.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    name_expr = "if(id % 10 > 0, 'big', concat('small', id % 7)) AS name"
    df = large.range(0, 8000, 1, 8).selectExpr(name_expr, "id")
    table = write_keyed_table(large, target, df)
    assert_rows_equal(table.read(), df)
    assert len(list(Path(table.last_write, "name=big").iterdir())) > 1


def test_task_retry_does_not_duplicate_rows(spark, target):
    table = write_keyed_table(spark, target, make_keyed_df(spark).limit(0))
    assert table.read().dtypes == [("name", "string"), ("value", "bigint")]
    assert table.read().isEmpty()

    root = Path(table.last_write)
    # Simulate a partially written file left by a failed task.
    (root / "_draft-lost").write_bytes(b"PAR1")
    df = make_keyed_df(spark).coalesce(1).sortWithinPartitions("name")
    for _ in range(2):
        df.mapInArrow(
            _make_partition_writer(root, "name", "snappy"), "nothing int"
        ).collect()
    assert_rows_equal(table.read(), ROWS)


def test_key_filter_prunes_other_partitions(spark, target):
    table = write_keyed_table(spark, target, make_keyed_df(spark))
    (pruned_file,) = Path(table.last_write, "name=a").iterdir()
    # Corrupt the file so that the read fails unless its partition is pruned.
    pruned_file.write_bytes(b"damaged")
    assert_rows_equal(table.read().filter("name = 'b'"), [("b", 2)])


@pytest.mark.parametrize("name", ["a/../../b", "", None])
def test_invalid_partition_value_leaves_table_unchanged(spark, target, name):
    table = write_keyed_table(spark, target, make_keyed_df(spark))
    with pytest.raises(Exception, match="cannot name a folder"):
        table.replace(make_keyed_df(spark, [(name, 1)]))
    assert_rows_equal(VersionedTable(spark, target).read(), ROWS)


def test_only_superseded_folders_are_unused_after_switch_to_keyed_layout(spark, target):
    VersionedTable(spark, target, "name").replace(make_keyed_df(spark, [("first", 1)]))
    table = VersionedTable(spark, target, "name", keyed=True)
    assert table.unused_folders() == []

    table.replace(make_keyed_df(spark, [("second", 2)]))
    table.replace(make_keyed_df(spark))
    unused = sorted(Path(folder).name for folder in table.unused_folders())
    assert unused == ["name=first", "name=second"]
    assert_rows_equal(table.read(version=1), [("first", 1)])
    assert_rows_equal(table.read(), ROWS)
