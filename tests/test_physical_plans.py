"""Tests for physical plan properties that the reports need to scale to large inputs."""

from __future__ import annotations

import re
from datetime import date

import pytest

from costloom import DateRange, plans
from costloom.operators.billing import filter_usage_by_month
from costloom.sources.metering import MeteringTables
from tests.support.tables import parse_time, statement


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("name", plans.__all__)
def test_reports_avoid_unscalable_operators(spark, awkward, plan_of, name):
    plan = plan_of(getattr(plans, name)(spark, awkward), "simple")
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|collect_list|collect_set", plan
    )
    single_partition_inputs = re.findall(
        r"Exchange SinglePartition.*\n(?:\W*Project .*\n)?\W*(\w+)", plan
    )
    assert all(operator.endswith("Aggregate") for operator in single_partition_inputs)


def test_filters_are_pushed_down_to_file_scans(spark, sample, plan_of):
    dates = DateRange.parse("2025-01-01..2025-01-31")
    plan = plan_of(
        plans.cost_per_query(spark, sample, dates=dates, warehouse_ids=["a", "b"])
    )
    for pushed_filter in (
        "GreaterThanOrEqual(usage_date,2025-01-01)",
        "EqualTo(billing_origin_product,SQL)",
        "In(usage_metadata.warehouse_id, [a,b])",
        "LessThan(start_time,2025-02-01T00:00)",
        "In(compute.warehouse_id, [a,b])",
    ):
        assert pushed_filter in plan


def test_pricing_uses_broadcast_join_with_auto_broadcast_disabled(
    spark, sample, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for report in (plans.daily_sku_spend, plans.usage_pricing_audit):
        joins = re.findall(r"\w+Join", plan_of(report(session, sample), "simple"))
        assert set(joins) == {"BroadcastHashJoin"}


def test_salted_join_preserves_column_pruning(large, awkward, plan_of):
    plan = plan_of(plans.approx_tenant_query_cost(large, awkward))
    assert "_salt" in plan
    (read_schema,) = re.findall(r"ReadSchema: (.*start_time.*)", plan)
    assert not re.search("statement_id|read_bytes|query_source", read_schema)


@pytest.mark.parametrize(
    "report", [plans.usage_tenant_resolver, plans.usage_tenant_as_of]
)
def test_caller_filter_is_pushed_down_through_salted_join(
    large, awkward, plan_of, report
):
    plan = plan_of(report(large, awkward).filter("usage_date = DATE '2025-02-01'"))
    scans = re.findall(r"billing_usage.*\n(.*)", plan)
    assert "_salt" in plan
    assert scans and all(
        "EqualTo(usage_date,2025-02-01)" in filters for filters in scans
    )
    assert any("IsNull(identity_metadata.run_as)" in filters for filters in scans)


def test_billing_month_filter_is_pushed_down(large, awkward, plan_of):
    large.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = plan_of(
        filter_usage_by_month(MeteringTables(large, awkward).usage, date(2025, 2, 10))
    )
    assert "GreaterThanOrEqual(usage_date,2025-02-01)" in plan
    assert "LessThan(usage_end_time,2025-03-01T00:00)" in plan


def test_duration_percentiles_reuse_exchange(spark, sample, plan_of):
    latency_df = plans.warehouse_query_stats(spark, sample)
    latency_df.collect()
    assert "ReusedExchange" in plan_of(latency_df)


def test_concurrency_shuffles_statements_once_then_only_hourly_rows(
    spark, source_of, plan_of
):
    source = source_of(query_history=[statement("a", end_time=parse_time("10:20"))])
    peaks_df = plans.warehouse_peak_concurrency(spark, source)
    peaks_df.collect()
    plan = plan_of(peaks_df, "simple").partition("Initial Plan")[0]
    operators = re.findall("Exchange|Generate|Window", plan)[::-1]
    assert operators == [
        "Generate",
        "Exchange",
        "Generate",
        "Window",
        "Exchange",
        "Window",
    ]
