from __future__ import annotations

import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from costloom import jobs, plans, streaming, tables_in
from costloom.sources.readers import MissingColumnsError, read_table
from costloom.sources.schemas import SCHEMAS
from costloom.sources.shared_folder import is_small, materialize, shared_folder
from costloom.sources.versioned import VersionedTable
from tests.support.compare import assert_rows_equal
from tests.support.tables import parse_date, usage

FIRST = parse_date("2025-01-01")
SECOND = parse_date("2025-01-02")


def days(spark, **values):
    rows = (f"(DATE '2025-01-0{name[-1]}', {value})" for name, value in values.items())
    return spark.sql(f"SELECT * FROM VALUES {', '.join(rows)} AS t(day, value)")


def test_source_accepts_dataframes_and_catalog_names(spark, awkward):
    source = {
        table: spark.read.parquet(f"{awkward}/{table}.parquet") for table in SCHEMAS
    }
    source["billing_usage"].withColumn("extra", lit(1)).createOrReplaceTempView(
        "metered"
    )
    source["billing_usage"] = "metered"
    assert_rows_equal(
        plans.warehouse_cost(spark, source), plans.warehouse_cost(spark, awkward)
    )


def test_source_accepts_extra_struct_fields_and_other_numeric_types(spark, awkward):
    prices_df = spark.read.parquet(f"{awkward}/list_prices.parquet")
    amount = col("pricing.effective_list.default").cast("decimal(38,18)")
    extended_pricing = col("pricing").withField("promotional", amount)
    pricing = extended_pricing.withField("effective_list.default", amount)
    source = tables_in(awkward) | {
        "list_prices": prices_df.withColumn("pricing", pricing)
    }
    assert_rows_equal(
        plans.daily_sku_spend(spark, source), plans.daily_sku_spend(spark, awkward)
    )


def test_source_accepts_job_output_table(spark, source_of, target):
    raw_source = source_of(billing_usage=[usage(5)] * 2 + [usage(-1)])
    jobs.usage_ingest(spark, raw_source, target=target)
    clean_source = tables_in(raw_source) | {"billing_usage": f"{target}/usage_accepted"}
    assert_rows_equal(
        plans.daily_sku_spend(spark, clean_source).select("cost_usd"), [(5,)]
    )


def test_source_accepts_streaming_dataframes_and_views(spark, awkward):
    changes_df = spark.readStream.load(
        f"{awkward}/warehouses.parquet", schema=SCHEMAS["warehouses"]
    )
    changes_df.createOrReplaceTempView("change_feed")
    expected_df = streaming.stream_warehouse_snapshot(spark, awkward)
    for stream in (changes_df, "change_feed"):
        assert_rows_equal(
            streaming.stream_warehouse_snapshot(spark, {"warehouses": stream}),
            expected_df,
        )


def test_read_table_raises_on_missing_column(spark, tmp_path):
    incomplete_df = spark.sql("SELECT 'ws1' AS workspace_id")
    incomplete_df.write.parquet(f"{tmp_path}/workspaces.parquet")
    for source in (str(tmp_path), {"workspaces": incomplete_df}):
        with pytest.raises(MissingColumnsError, match="workspace_name"):
            read_table(spark, source, "workspaces", verify=True)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )
    assert_rows_equal(materialized_df, [(0,), (1,), (2,)])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_is_small_returns_false_for_filtered_large_input(spark):
    assert is_small(spark.range(10))
    assert not is_small(spark.range(10**12).filter("id = 1"))


def test_replace_days_does_not_rewrite_other_partitions(spark, target):
    table = VersionedTable(spark, target, "day")
    table.replace(days(spark, day1=1, day2=2))
    first_files, second_files = (
        table.read([day]).inputFiles() for day in (FIRST, SECOND)
    )

    table.replace_days(days(spark, day2=20), [SECOND], reason="late")

    reopened = VersionedTable(spark, target)
    assert_rows_equal(reopened.read(), [(FIRST, 1), (SECOND, 20)])
    assert_rows_equal(reopened.read(version=1), [(FIRST, 1), (SECOND, 2)])
    assert reopened.read([FIRST]).inputFiles() == first_files
    assert reopened.notes == {"reason": "late"}
    (unused_dir,) = reopened.unused_folders()
    assert unused_dir in second_files[0]


def test_failed_write_leaves_table_unchanged(spark, target):
    table = VersionedTable(spark, target)
    table.replace(spark.range(2), step=1)
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('stop')) AS id"
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df, step=2)
    assert_rows_equal(VersionedTable(spark, target).read(), [(0,), (1,)])
    assert VersionedTable(spark, target).notes == {"step": 1}


def test_concurrent_writer_fails_without_overwriting_first_commit(spark, target):
    first_writer = VersionedTable(spark, target)
    second_writer = VersionedTable(spark, target)
    first_writer.append(spark.range(1))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(5))
    assert VersionedTable(spark, target).read().count() == 1


def test_empty_table_preserves_schema(spark, target):
    table = VersionedTable(spark, target, "day")
    table.replace(days(spark, day1=1).limit(0))
    assert table.read().dtypes == [("day", "date"), ("value", "int")]
    assert table.read().isEmpty()


def test_replace_does_not_delete_existing_files(spark, target):
    unrelated_file = Path(target, "notes.txt")
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("mine")
    table = VersionedTable(spark, target)
    table.replace(spark.range(1))
    paths_before = set(Path(target).rglob("*"))
    table.replace(spark.range(2))
    assert unrelated_file in paths_before and paths_before < set(
        Path(target).rglob("*")
    )


def test_expire_retains_recent_versions_and_writes_from_previous_runs(spark, target):
    VersionedTable(spark, target).replace(spark.range(1))
    table = VersionedTable(spark, target)
    for row_count in (2, 3, 4):
        table.replace(spark.range(row_count))
    table.expire(keep_versions=2)
    assert [table.read(version=version).count() for version in (1, 3, 4)] == [1, 3, 4]
    assert len(table.unused_folders()) == 2


def test_opening_table_with_different_partition_column_raises(spark, target):
    VersionedTable(spark, target, "day").replace(days(spark, day1=1))
    with pytest.raises(ValueError, match="divided by day"):
        VersionedTable(spark, target, "month")


def test_local_session_cleans_up_only_its_own_scratch_dir(tmp_path):
    other_app_dir = tmp_path / "costloom" / "scratch-of-another-application"
    other_app_dir.mkdir(parents=True)
    script = (
        "import sys; from costloom import build_session; "
        "from costloom.sources.shared_folder import new_folder; "
        "spark = build_session(1, {'spark.checkpoint.dir': sys.argv[1]}); "
        "spark.range(1).write.parquet(new_folder(spark) + '/rows')"
    )
    # The Spark JVM inherits the captured output pipes, so this also waits for the JVM to exit.
    command = [sys.executable, "-c", script, tmp_path]
    subprocess.run(
        command, cwd=Path(__file__).parents[1], check=True, capture_output=True
    )
    assert list(other_app_dir.parent.iterdir()) == [other_app_dir]
