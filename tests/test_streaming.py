"""Streaming results must converge to batch results despite restarts, replays and late data."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from costloom import crosscheck, streaming
from costloom.catalog import QUERIES
from costloom.sources.versioned import VersionedTable
from costloom.streaming import revisions
from costloom.streaming.runner import TriggerConfig
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import assert_matches_sql, assert_rows_equal
from tests.support.faults import stopped_at
from tests.support.tables import (
    parse_time,
    append_input_file,
    parse_date,
    price,
    statement,
    usage,
    warehouse,
)

STREAMED_TABLES = ("billing_usage", "query_history", "warehouses")


@pytest.mark.parametrize("name", streaming.__all__)
def test_result_is_unaffected_by_batching_restarts_and_replays(
    spark, source_of, target, name
):
    tables = make_edge_case_tables(seed=2)
    source = source_of(
        **tables | {table: tables[table][:20] for table in STREAMED_TABLES}
    )
    query_fn = QUERIES[name]
    query_fn(spark, source, target=target)

    for table in STREAMED_TABLES:
        append_input_file(source, table, tables[table][20::2])
        append_input_file(source, table, tables[table][21::2])
    single_file_trigger = TriggerConfig(files_per_batch=1)
    with stopped_at(1, after=True):
        query_fn(spark, source, target=target, pace=single_file_trigger)

    result_df = query_fn(spark, source, target=target, pace=single_file_trigger)
    assert_matches_sql(result_df, source, crosscheck.statements()[name])


def test_statement_cost_is_emitted_after_usage_arrives_then_updated(
    spark, source_of, target
):
    source = source_of(query_history=[statement("a", 1)])

    def refresh_costs():
        costs_df = streaming.stream_cost_per_query(spark, source, target=target)
        return costs_df.select("statement_id", "cost_usd")

    assert_rows_equal(refresh_costs(), [])
    append_input_file(source, "billing_usage", [usage(8)])
    assert_rows_equal(refresh_costs(), [("a", 8.0)])
    append_input_file(source, "query_history", [statement("b", 3)])
    assert_rows_equal(refresh_costs(), [("a", 2.0), ("b", 6.0)])


def test_usage_resolves_orphaned_queries_regardless_of_arrival_order(
    spark, source_of, target
):
    source = source_of(
        query_history=[statement("early")], billing_usage=[usage(0, "15:30")]
    )

    def refresh_orphaned_ids():
        orphaned_df = streaming.stream_orphaned_queries(spark, source, target=target)
        return orphaned_df.select("statement_id")

    assert_rows_equal(refresh_orphaned_ids(), [("early",)])
    append_input_file(source, "billing_usage", [usage()])
    append_input_file(source, "query_history", [statement("late", start="15:00")])
    assert_rows_equal(refresh_orphaned_ids(), [])


def test_late_statement_merges_sessions_across_midnight(spark, source_of, target):
    first_ts = parse_time("2025-02-03 23:55")
    last_ts = parse_time("2025-02-04 00:14")
    old_ts = parse_time("2025-01-01 12:00")
    source = source_of(
        query_history=[statement(str(ts), 1, ts) for ts in (first_ts, last_ts, old_ts)]
    )
    assert (
        streaming.stream_warehouse_sessions(spark, source, target=target).count() == 3
    )

    append_input_file(
        source, "query_history", [statement("bridge", 1, "2025-02-04 00:05")]
    )
    sessions_df = streaming.stream_warehouse_sessions(spark, source, target=target)
    assert_rows_equal(
        sessions_df, [("w1", old_ts, old_ts, 1, 1), ("w1", first_ts, last_ts, 3, 3)]
    )


def test_micro_batch_rewrites_only_affected_date_partitions(spark, source_of, target):
    source = source_of(billing_usage=[usage(1), usage(2, "2024-06-01 10:30")])

    def refresh_and_list_recent_partition_files():
        streaming.stream_warehouse_hour_cost(spark, source, target=target)
        table = VersionedTable(spark, f"{target}/warehouse_hours")
        return table.read([parse_date("2025-02-03")]).inputFiles()

    files_before = refresh_and_list_recent_partition_files()
    append_input_file(
        source,
        "billing_usage",
        [usage(-2, "2024-06-01 10:30", record_type="RETRACTION")],
    )
    assert refresh_and_list_recent_partition_files() == files_before
    hourly_costs_df = streaming.stream_warehouse_hour_cost(spark, source, target=target)
    assert_rows_equal(hourly_costs_df.select("hour_cost_usd"), [(1,), (0,)])


def test_late_usage_rewrites_only_statements_in_affected_hour(spark, source_of, target):
    history = [
        statement("a"),
        statement("b", start="15:00"),
        statement("c", warehouse="w2"),
    ]
    source = source_of(
        billing_usage=[usage(1), usage(2, "15:30")], query_history=history
    )
    streaming.stream_cost_per_query(spark, source, target=target)
    append_input_file(source, "billing_usage", [usage(4)])
    costs_df = streaming.stream_cost_per_query(spark, source, target=target)

    assert_rows_equal(
        costs_df.select("statement_id", "cost_usd"), [("a", 5.0), ("b", 2.0)]
    )
    last_write_df = VersionedTable(
        spark, f"{target}/live_statement_costs"
    ).read_last_write()
    assert_rows_equal(last_write_df.select("statement_id"), [("a",)])


def test_late_statement_rewrites_only_affected_sessions(spark, source_of, target):
    history = [
        statement(start_time, 1, start_time)
        for start_time in ("08:00", "10:00", "10:15", "18:00")
    ]
    source = source_of(
        query_history=[*history, statement("other", 1, "10:05", warehouse="w2")]
    )
    streaming.stream_warehouse_sessions(spark, source, target=target)
    append_input_file(source, "query_history", [statement("bridge", 1, "10:07")])
    assert (
        streaming.stream_warehouse_sessions(spark, source, target=target).count() == 4
    )

    last_write_df = VersionedTable(
        spark, f"{target}/warehouse_sessions"
    ).read_last_write()
    assert_rows_equal(
        last_write_df.select("statements", "is_removed"),
        [(3, False), (1, True), (1, True)],
    )


def test_storage_stays_bounded_while_stream_runs(spark, source_of, target, monkeypatch):
    monkeypatch.setattr(revisions, "MAX_WRITES_PER_DAY", 1)
    source = source_of(billing_usage=[usage()], query_history=[statement("a")])
    for _ in range(4):
        append_input_file(source, "billing_usage", [usage()])
    trigger_config = TriggerConfig(files_per_batch=1, keep_versions=1)
    costs_df = streaming.stream_cost_per_query(
        spark, source, target=target, pace=trigger_config
    )

    assert_rows_equal(costs_df.select("cost_usd"), [(5.0,)])
    assert len(list(Path(target, "live_statement_costs", "data").iterdir())) == 2
    assert (
        VersionedTable(spark, f"{target}/live_statement_costs/hours").unused_folders()
        == []
    )


def test_stream_reads_partitioned_input_table(spark, awkward, tmp_path):
    usage_df = spark.read.parquet(f"{awkward}/billing_usage.parquet")
    usage_df.coalesce(1).write.partitionBy("usage_date").parquet(
        f"{tmp_path}/billing_usage.parquet"
    )
    result_df = streaming.stream_usage_dedup(spark, str(tmp_path))
    assert_matches_sql(
        result_df, awkward, crosscheck.statements()["stream_usage_dedup"]
    )


@pytest.mark.parametrize("name", ["stream_cost_per_query", "stream_warehouse_sessions"])
def test_stream_starts_with_empty_input_directories(spark, tmp_path, target, name):
    append_input_file(tmp_path, "list_prices", [price()])
    for table in STREAMED_TABLES:
        (tmp_path / f"{table}.parquet").mkdir()
    assert QUERIES[name](spark, str(tmp_path), target=target).isEmpty()

    append_input_file(tmp_path, "billing_usage", [usage()])
    append_input_file(tmp_path, "query_history", [statement("a")])
    assert QUERIES[name](spark, str(tmp_path), target=target).count() == 1


def test_stream_with_processing_time_trigger_runs_until_stopped(
    spark, source_of, target
):
    source = source_of(warehouses=[warehouse(name="Before")])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while VersionedTable(spark, f"{target}/warehouse_snapshot").version < version:
            assert time.monotonic() < deadline
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        options = {"target": target, "pace": TriggerConfig(every="200 milliseconds")}
        stream_future = pool.submit(
            streaming.stream_warehouse_snapshot, spark, source, **options
        )
        try:
            wait_for_version(1)
            append_input_file(
                source, "warehouses", [warehouse(name="After", changed="2025-01-01")]
            )
            wait_for_version(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_rows_equal(stream_future.result().select("warehouse_name"), [("After",)])
