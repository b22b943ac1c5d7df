"""Tests for bill adjustments, exports and budgets, on inputs small enough to verify by hand."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from costloom import VersionedTable, jobs, plans
from costloom.jobs import chargeback
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    budget,
    append_input_file,
    tenant_mapping,
    parse_date,
    statement,
    usage,
)

DECEMBER = parse_date("2024-12-01")
JANUARY = parse_date("2025-01-01")
FEBRUARY = parse_date("2025-02-01")
LAST_HOUR = "2024-12-31 10:30"


@pytest.fixture
def late_usage(source_of):
    return source_of(
        billing_usage=[
            usage(100, LAST_HOUR),
            usage(8, LAST_HOUR, ingestion_date=JANUARY),
        ],
        query_history=[
            statement("a", 1, LAST_HOUR, tenant="acme"),
            statement("b", 3, LAST_HOUR),
        ],
    )


def test_late_usage_is_billed_in_ingestion_month(spark, late_usage, target):
    debits = [
        (JANUARY, DECEMBER, "acme", "QUERY_SHARE", "DEBIT", 2.0, 1.0),
        (JANUARY, DECEMBER, "Unattributable", "QUERY_SHARE", "DEBIT", 6.0, 3.0),
    ]
    options = {"target": target, "discount": 0.5}
    assert_rows_equal(
        jobs.tenant_bill_adjustments(spark, late_usage, **options), debits
    )

    idle_usage_args = {
        "end": "2024-12-05 10:30",
        "ingestion_date": parse_date("2025-02-09"),
    }
    offsetting_rows = [
        usage(5, tenant="beta", **idle_usage_args),
        usage(-5, tenant="beta", **idle_usage_args),
    ]
    append_input_file(
        late_usage,
        "billing_usage",
        [usage(-4, tenant="acme", **idle_usage_args), *offsetting_rows],
    )
    credit = (FEBRUARY, DECEMBER, "acme", "DIRECT", "CREDIT", -4.0, -2.0)
    assert_rows_equal(
        jobs.tenant_bill_adjustments(spark, late_usage, **options), [*debits, credit]
    )


def test_rejects_adjustments_that_do_not_reconcile_with_final_cost(
    spark, late_usage, monkeypatch
):
    bill_lines = chargeback.bill_lines
    monkeypatch.setattr(
        chargeback, "bill_lines", lambda *args: bill_lines(*args).filter("list_usd > 2")
    )
    with pytest.raises(chargeback.UnbalancedBillError):
        jobs.tenant_bill_adjustments(spark, late_usage)


def test_export_is_partitioned_by_tenant(spark, source_of, target):
    tenants = ["acme", "ACME", "a/../b", "a_.._b", "", "withheld", "é" * 300]
    mapping = [tenant_mapping(f"p{i}", tenant) for i, tenant in enumerate(tenants)]
    stale_source = source_of(
        billing_usage=[usage(99, tenant="acme")], tenant_key_mapping=mapping
    )
    jobs.tenant_cost_export(spark, stale_source, target=target)

    rows = [usage(tenant=tag) for tag in [*tenants, "stranger", None]]
    source = source_of(billing_usage=rows, tenant_key_mapping=mapping)
    totals = jobs.tenant_cost_export(spark, source, target=target).select(
        "tenant_id", "list_usd"
    )
    assert_rows_equal(totals, [(None, 2.0), *((tenant, 1.0) for tenant in tenants)])

    export_path = Path(VersionedTable(spark, f"{target}/tenant_export").last_write)
    tenants_by_partition = {
        folder.name: pq.read_table(folder)["tenant_id"].to_pylist()
        for folder in export_path.glob("recipient=*")
    }
    assert tenants_by_partition.pop("recipient=withheld") == [None, None]
    assert sorted(tenants_by_partition.values()) == [
        [tenant] for tenant in sorted(tenants)
    ]


def test_export_writes_one_file_per_tenant_without_per_tenant_tasks(
    spark, source_of, target
):
    tenants = [f"t{i}" for i in range(1200)]
    source = source_of(
        billing_usage=[usage(tenant=tenant) for tenant in tenants],
        tenant_key_mapping=[
            tenant_mapping(f"p-{tenant}", tenant) for tenant in tenants
        ],
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    totals = jobs.tenant_cost_export(spark, source, target=target).select(
        "tenant_id", "list_usd"
    )
    assert_rows_equal(totals, [(tenant, 1.0) for tenant in tenants])

    export_jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id)
        for job in export_jobs
        for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) < len(tenants)
    export_path = Path(VersionedTable(spark, f"{target}/tenant_export").last_write)
    assert [
        len(list(folder.iterdir())) for folder in export_path.glob("recipient=*")
    ] == [1] * 1200
    (version_file,) = Path(target, "tenant_export", "versions").glob("*.json")
    assert "recipient=" not in version_file.read_text()


def test_budget_is_exhausted_only_when_strictly_exceeded(spark, source_of):
    active_tenants = ["projected", "overdrawn", "unbudgeted"]
    out_of_range_usage = [
        usage(999, f"{day} 12:00", tenant="idle")
        for day in ("2025-01-31", "2025-02-17")
    ]
    source = source_of(
        billing_usage=[
            *(usage(32, tenant=tenant) for tenant in active_tenants),
            *out_of_range_usage,
        ],
        tenant_budgets=[
            budget(1, "projected", 1),
            budget(2, "projected", 20, "0.5"),
            budget(3, "projected", 2, end="2025-02-16"),
            budget(4, "overdrawn", 31),
            budget(5, "idle", 0),
        ],
    )
    assert_rows_equal(
        plans.tenant_budget_burn(spark, source).drop("discount"),
        [
            ("projected", 20, 16.0, 4.0, 28.0, parse_date("2025-02-21")),
            ("overdrawn", 31, 32.0, -1.0, 56.0, parse_date("2025-02-03")),
            ("idle", 0, 0.0, 0.0, 0.0, None),
        ],
    )
