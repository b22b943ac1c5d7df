"""Tests for the tables that jobs write, including after interruptions and reruns."""

from __future__ import annotations

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, input_file_name

from costloom import DateRange, jobs, plans
from costloom.jobs import chargeback
from costloom.sources.readers import MissingColumnsError
from costloom.sources.versioned import VersionedTable
from tests.support.compare import assert_rows_equal, collect_rows
from tests.support.faults import stopped_at
from tests.support.tables import (
    append_input_file,
    tenant_mapping,
    parse_date,
    price,
    request,
    statement,
    usage,
)

PERIOD_COLUMNS = ["principal_name", "tenant_id", "effective_from", "effective_to"]
JANUARY = parse_date("2025-01-01")
FEBRUARY = parse_date("2025-02-01")


@pytest.fixture
def table(spark, target):
    return lambda name: VersionedTable(spark, f"{target}/{name}")


@pytest.fixture
def little_of_everything(source_of):
    late_row = usage(2, "2025-01-20 10:30", ingestion_date=parse_date("2025-02-10"))
    return source_of(
        billing_usage=[
            usage(6, "2025-01-20 10:30"),
            late_row,
            late_row,
            usage(3, run_as="ann"),
            usage(-1),
        ],
        query_history=[
            statement("a", start="2025-01-20 10:00"),
            statement("b", tenant="acme"),
        ],
        tenant_key_mapping=[
            tenant_mapping(),
            tenant_mapping(),
            tenant_mapping("bob", principal_type="robot"),
        ],
        mapping_changes=[request(1, tenant="beta"), request(2, None)],
    )


@pytest.mark.parametrize(
    ("job", "name", "stop"),
    [
        (jobs.cost_per_query_table, "cost_per_query", 1),
        (jobs.cost_per_query_refresh, "statement_costs", 2),
        (jobs.dashboard_refresh, "dashboard/cost_overview", 3),
        (jobs.monthly_tenant_chargeback, "tenant_bills", 1),
        (jobs.priced_usage_ledger, "usage_ledger", 1),
        (jobs.tenant_bill_adjustments, "bill_adjustments", 1),
        (jobs.tenant_cost_export, "tenant_export", 1),
        (jobs.tenant_mapping_apply_changes, "tenant_key_mapping", 3),
        (jobs.tenant_mapping_load, "tenant_key_mapping", 2),
        (jobs.tenant_setup_run, "tenant_key_mapping", 2),
        (jobs.usage_ingest, "usage_accepted", 2),
    ],
)
def test_job_is_idempotent_after_interruption(
    spark, little_of_everything, target, table, job, name, stop
):
    expected = collect_rows(
        job(spark, little_of_everything, target=f"{target}/clean").drop("action")
    )
    with stopped_at(stop):
        job(spark, little_of_everything, target=target)
    for _ in range(2):
        assert_rows_equal(
            job(spark, little_of_everything, target=target).drop("action"), expected
        )
        assert_rows_equal(table(name).read(), table(f"clean/{name}").read())


def test_cost_per_query_table_is_replaced_atomically(spark, source_of, target, table):
    old_source = source_of(billing_usage=[usage()], query_history=[statement("old")])
    noon = "2025-02-05 12:00"
    new_source = source_of(
        billing_usage=[usage(end=noon)], query_history=[statement("new", start=noon)]
    )
    jobs.cost_per_query_table(spark, old_source, target=target)

    with stopped_at(1):
        jobs.cost_per_query_table(spark, new_source, target=target)
    assert_rows_equal(table("cost_per_query").read().select("statement_id"), [("old",)])
    jobs.cost_per_query_table(spark, new_source, target=target)
    assert_rows_equal(table("cost_per_query").read().select("statement_id"), [("new",)])


def test_refresh_rewrites_only_partitions_with_new_input(
    spark, source_of, target, table
):
    unchanged_ts, redelivered_ts, late_ts = (
        f"2024-12-0{day} 10:30" for day in (1, 2, 3)
    )
    rows = [usage(4, unchanged_ts), usage(4, redelivered_ts), usage(4, late_ts)]
    history = [
        statement("a", 1, unchanged_ts),
        statement("b", 1, redelivered_ts),
        statement("c", 1, late_ts),
    ]
    source = source_of(billing_usage=rows, query_history=history)
    jobs.cost_per_query_refresh(spark, source, target=target)
    unchanged_files = (
        table("statement_costs").read([parse_date("2024-12-01")]).inputFiles()
    )

    append_input_file(source, "billing_usage", [rows[1]])
    append_input_file(source, "query_history", [statement("late", 3, late_ts)])
    assert_rows_equal(
        jobs.cost_per_query_refresh(spark, source, target=target).drop("query_date"),
        [
            ("a", 4.0, 4.0, "UNCHANGED"),
            ("b", 8.0, 4.0, "UPDATED"),
            ("c", 1.0, 4.0, "UNCHANGED"),
            ("late", 3.0, None, "INSERTED"),
        ],
    )
    assert (
        table("statement_costs").read([parse_date("2024-12-01")]).inputFiles()
        == unchanged_files
    )
    jobs.cost_per_query_refresh(spark, source, target=target)
    assert table("statement_costs").version == 2


@pytest.mark.parametrize(
    "corrected",
    [
        {"statement_id": "b"},
        {"query_tags": {"tenant": "beta"}},
        {"execution_status": "FAILED"},
    ],
)
def test_refresh_applies_corrections_to_any_column(
    spark, source_of, target, table, corrected
):
    for row in (
        statement("a", tenant="acme"),
        statement("a", tenant="acme") | corrected,
    ):
        source = source_of(billing_usage=[usage(4)], query_history=[row])
        jobs.cost_per_query_refresh(spark, source, target=target, all_columns=True)
    stored_df = table("statement_costs").read().drop("query_date")
    assert_rows_equal(stored_df, plans.cost_per_query(spark, source))


def test_new_price_refreshes_only_affected_partitions(spark, source_of, target, table):
    times = ["2025-01-05 10:30", "2025-01-09 10:30"]
    source = source_of(
        billing_usage=[usage(1, time) for time in times],
        query_history=[statement(time, 1, time) for time in times],
    )
    jobs.cost_per_query_refresh(spark, source, target=target)
    append_input_file(source, "list_prices", [price(2, "2025-01-09 10:00")])
    changes_df = jobs.cost_per_query_refresh(spark, source, target=target)
    assert_rows_equal(
        changes_df.select("cost_usd", "change"), [(1.0, "UNCHANGED"), (3.0, "UPDATED")]
    )
    assert table("statement_costs").notes["changed_days"] == ["2025-01-09"]


def test_refresh_skips_already_processed_files(spark, little_of_everything, target):
    expected = collect_rows(
        jobs.cost_per_query_refresh(spark, little_of_everything, target=target)
    )
    for name in ("billing_usage", "query_history"):
        for file in Path(little_of_everything, f"{name}.parquet").iterdir():
            # Corrupt the file so that any read fails, but preserve its size and mtime.
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    assert_rows_equal(
        jobs.cost_per_query_refresh(spark, little_of_everything, target=target),
        expected,
    )


def test_ingest_preserves_records_from_earlier_batches(spark, source_of, target, table):
    valid_row, invalid_row = usage(1), usage(-2)
    jobs.usage_ingest(
        spark,
        source_of(billing_usage=[valid_row, valid_row, invalid_row]),
        target=target,
    )
    summary_df = jobs.usage_ingest(
        spark, source_of(billing_usage=[usage(10)]), target=target
    )
    assert_rows_equal(
        summary_df.drop("usage_date"), [("ACCEPTED", 2, 1, 11), ("BAD_SIGN", 1, 0, -2)]
    )
    quarantined_df = (
        table("usage_quarantine").read().select("usage_record_id", "status")
    )
    assert_rows_equal(quarantined_df, [(invalid_row["usage_record_id"], "BAD_SIGN")])


@pytest.mark.parametrize("session", ["spark", "large"])
def test_ingest_shuffles_once_per_table(
    request, session, source_of, target, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet
    plan_operators = []

    def explain_and_write(writer, path):
        writer._df.explain()
        plan_operators.append(
            re.findall(r"Exchange|Sort\b|HashAggregate", capsys.readouterr().out)
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    source = source_of(billing_usage=[usage(1), usage(-2)] * 2)
    for _ in range(2):
        jobs.usage_ingest(request.getfixturevalue(session), source, target=target)
    assert (
        plan_operators
        == [["Sort", "Exchange"], ["HashAggregate", "Exchange", "HashAggregate"]] * 2
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_ingest_deduplicates_only_identical_rows(request, session, source_of, target):
    row = usage(1, custom_tags={"a": "1", "b": None})
    reordered_row = row | {"custom_tags": {"b": None, "a": "1"}}
    distinct_rows = [
        row | {"custom_tags": {}},
        row | {"custom_tags": None},
        row | {"workspace_id": None},
    ]
    null_id_row = row | {"usage_record_id": None, "usage_metadata": None}
    spark = request.getfixturevalue(session)
    assert_rows_equal(jobs.usage_ingest(spark, source_of(), target=target), [])
    source = source_of(
        billing_usage=[row, reordered_row, *distinct_rows, null_id_row, null_id_row]
    )
    summary_df = jobs.usage_ingest(spark, source, target=target)
    assert_rows_equal(summary_df.drop("usage_date"), [("ACCEPTED", 5, 2, 5)])


def test_ingest_splits_large_partition_and_counts_many_duplicates(
    large, source_of, target, table
):
    rows = [usage(1) for _ in range(200)]
    for num_duplicates, expected_duplicates in [
        (2, 2),
        (100, 100),
        (50, 100),
        (0, 100),
    ]:
        source = source_of(billing_usage=rows + rows[:1] * num_duplicates)
        summary_df = jobs.usage_ingest(large, source, target=target)
        assert_rows_equal(
            summary_df.drop("usage_date"), [("ACCEPTED", 200, expected_duplicates, 200)]
        )
    file_counts_df = table("usage_accepted").read().groupBy(input_file_name()).count()
    assert max(row["count"] for row in file_counts_df.collect()) <= 50


def test_ingest_fails_on_missing_column(spark, source_of, tmp_path, target, table):
    usage_df = spark.read.parquet(
        f"{source_of(billing_usage=[usage()])}/billing_usage.parquet"
    )
    usage_df.drop("record_type").write.parquet(f"{tmp_path}/billing_usage.parquet")
    with pytest.raises(MissingColumnsError, match="record_type"):
        jobs.usage_ingest(spark, str(tmp_path), target=target)
    assert not table("usage_accepted").exists


def test_ledger_applies_one_price_per_record_and_overwrites_only_requested_dates(
    spark, source_of, target
):
    rows = [usage(1, "2025-01-10 12:00"), usage(10, "11:00")] * 2
    prices = [price(2, end="11:00"), price(3, "11:00")]
    source = source_of(billing_usage=rows, list_prices=prices)
    ledger_df = jobs.priced_usage_ledger(spark, source, target=target)
    assert_rows_equal(ledger_df.select("cost_usd"), [(2,), (30,)])

    repriced_source = source_of(billing_usage=rows, list_prices=[price(5)])
    ledger_df = jobs.priced_usage_ledger(
        spark, repriced_source, target=target, dates=DateRange(FEBRUARY)
    )
    assert_rows_equal(ledger_df.select("cost_usd"), [(2,), (50,)])


def test_rebilling_one_month_preserves_other_months(spark, source_of, target):
    rows = [usage(1, "2025-01-10 12:00", tenant="acme"), usage(10, tenant="acme")]
    jobs.monthly_tenant_chargeback(spark, source_of(billing_usage=rows), target=target)
    retagged_source = source_of(
        billing_usage=[row | {"custom_tags": {"tenant": "beta"}} for row in rows]
    )
    options = {"target": target, "month": parse_date("2025-02-16"), "discount": 0.15}
    bills_df = jobs.monthly_tenant_chargeback(spark, retagged_source, **options)
    assert_rows_equal(
        bills_df,
        [
            (JANUARY, "acme", "DIRECT", 1.0, 1.0),
            (FEBRUARY, "beta", "DIRECT", 10.0, 8.5),
        ],
    )


def test_single_month_chargeback_matches_full_run(spark, awkward):
    all_months_df = jobs.monthly_tenant_chargeback(spark, awkward)
    for month in (JANUARY, FEBRUARY):
        single_month_df = jobs.monthly_tenant_chargeback(spark, awkward, month=month)
        assert_rows_equal(single_month_df, all_months_df.filter(col("month") == month))


def test_unbalanced_bill_is_not_written(spark, source_of, target, table, monkeypatch):
    source = source_of(
        billing_usage=[usage(100, tenant="acme"), usage("0.01", tenant="beta")]
    )
    bill_lines = chargeback.bill_lines
    monkeypatch.setattr(
        chargeback, "bill_lines", lambda *args: bill_lines(*args).filter("list_usd > 1")
    )
    with pytest.raises(chargeback.UnbalancedBillError):
        jobs.monthly_tenant_chargeback(spark, source, target=target)
    assert not table("tenant_bills").exists


def test_all_dashboard_tables_share_one_date_range(spark, little_of_everything, target):
    jobs.dashboard_refresh(spark, little_of_everything, target=target)
    dates = DateRange(FEBRUARY)
    totals_df = jobs.dashboard_refresh(
        spark, little_of_everything, target=target, dates=dates
    )
    assert_rows_equal(totals_df.drop("data_set"), [(1, 2.0)] * 5)


def test_mapping_load_rejects_overlap_with_stored_mapping(
    spark, source_of, target, table
):
    stored_mapping = tenant_mapping("ann", "acme", "2024-01-01", "2025-01-01")
    jobs.tenant_mapping_load(
        spark, source_of(tenant_key_mapping=[stored_mapping]), target=target
    )
    rows = [
        tenant_mapping("ann", "overlapping", "2024-12-31", "2025-01-01"),
        tenant_mapping("ann", "touching", "2025-01-01"),
        tenant_mapping("bob", "no start", None),
        tenant_mapping(None, "no name"),
    ]
    report_df = jobs.tenant_mapping_load(
        spark, source_of(tenant_key_mapping=rows), target=target
    )

    rejected = [
        ("overlapping", "OVERLAP"),
        ("no start", "MISSING_VALUE"),
        ("no name", "MISSING_VALUE"),
    ]
    loaded = [("touching", "LOADED")]
    assert_rows_equal(report_df.select("tenant_id", "status"), rejected + loaded)
    assert_rows_equal(
        table("mapping_refused").read().select("tenant_id", "status"), rejected
    )
    assert_rows_equal(
        table("tenant_key_mapping").read().select("tenant_id"),
        [("acme",), ("touching",)],
    )


def test_mapping_load_after_setup_rejects_same_rows_as_fresh_load(
    spark, source_of, target, table
):
    input_rows = [
        tenant_mapping("ann", "sound"),
        tenant_mapping("bob", "one"),
        tenant_mapping("bob", "other", "2024-06-01"),
        tenant_mapping("cy", "bad type", principal_type="robot"),
        tenant_mapping("di", "bad period", end="2023-01-01"),
    ]
    setup_only_rows = [
        tenant_mapping("ed", "standing"),
        tenant_mapping("flo", "withdrawn", principal_type="robot"),
    ]
    jobs.tenant_setup_run(
        spark, source_of(tenant_key_mapping=input_rows + setup_only_rows), target=target
    )

    source = source_of(tenant_key_mapping=input_rows)
    report_df = jobs.tenant_mapping_load(spark, source, target=target)
    assert_rows_equal(report_df, jobs.tenant_mapping_load(spark, source))
    assert table("mapping_refused").read().count() == 4
    assert_rows_equal(
        table("mapping_withdrawn").read().select("tenant_id"), [("withdrawn",)]
    )
    assert_rows_equal(
        table("tenant_key_mapping").read().select("tenant_id"),
        [("sound",), ("standing",)],
    )


def test_setup_publishes_all_usage_and_reports_coverage_for_last_30_days(
    spark, source_of
):
    source = source_of(billing_usage=[usage(1, "2023-01-01 10:30"), usage(2)])
    assert (
        jobs.tenant_setup_run(spark, source, view="everything").first().row_count == 1
    )
    assert_rows_equal(spark.table("everything").select("usage_quantity"), [(1,), (2,)])


def test_mapping_change_closes_old_row_and_inserts_new_row_atomically(
    spark, source_of, target, table
):
    requests = [
        request(1, tenant="overruled"),
        request(2, tenant="beta"),
        request(3, tenant=None),
    ]
    source = source_of(tenant_key_mapping=[tenant_mapping()], mapping_changes=requests)
    start = parse_date("2024-01-01")
    with stopped_at(3):
        jobs.tenant_mapping_apply_changes(spark, source, target=target)
    assert_rows_equal(
        table("tenant_key_mapping").read().select(PERIOD_COLUMNS),
        [("ann", "acme", start, None)],
    )

    jobs.tenant_mapping_apply_changes(spark, source, target=target)
    assert_rows_equal(
        table("tenant_key_mapping").read().select(PERIOD_COLUMNS),
        [("ann", "acme", start, JANUARY), ("ann", "beta", JANUARY, None)],
    )
    rejected_df = table("mapping_changes_refused").read()
    assert_rows_equal(rejected_df.select("change_id", "status"), [(3, "MISSING_VALUE")])


def test_setup_resolves_tenants_using_all_stored_mappings(
    spark, source_of, target, table
):
    jobs.tenant_setup_run(
        spark, source_of(tenant_key_mapping=[tenant_mapping("ann")]), target=target
    )
    source = source_of(
        billing_usage=[usage(run_as="ann"), usage(run_as="bob")],
        tenant_key_mapping=[tenant_mapping("bob", None)],
    )
    coverage_df = jobs.tenant_setup_run(spark, source, target=target, view="set_up")
    assert_rows_equal(
        coverage_df.drop("source"),
        [("MAPPING", 1, 1, 50), ("FALLBACK_IDENTITY", 1, 1, 50)],
    )
    assert_rows_equal(spark.table("set_up").select("tenant_key"), [("acme",), ("bob",)])
    assert table("mapping_incomplete").read().count() == 1
