"""Tests for query defaults: the current date, list prices and no filters."""

from __future__ import annotations

from costloom import jobs, params, plans
from tests.support.compare import assert_rows_equal
from tests.support.tables import tenant_mapping, parse_date, statement, usage, warehouse


def test_current_date_is_resolved_at_call_time(spark, source_of, monkeypatch):
    source = source_of(
        billing_usage=[usage(1), usage(20, "2031-05-05 10:30")],
        tenant_key_mapping=[
            tenant_mapping("ann", end="2031-05-06"),
            tenant_mapping("bob", end="2031-05-07"),
        ],
    )
    monkeypatch.setattr(params, "today", lambda: parse_date("2031-05-06"))
    assert plans.billing_total_check(spark, source).first().cost_usd == 20
    assert_rows_equal(
        plans.active_tenant_mapping(spark, source).select("principal_name"), [("bob",)]
    )


def test_no_discount_or_node_cost_is_applied_by_default(spark, source_of):
    source = source_of(billing_usage=[usage(10)], warehouses=[warehouse()])
    assert jobs.monthly_tenant_chargeback(spark, source).first().net_usd == 10
    assert (
        plans.serverless_vs_classic(spark, source).first().total_estimated_cost_usd
        == 10
    )


def test_drilldown_with_only_tenant_filter_returns_all_tenant_statements(
    spark, source_of
):
    old_timestamp = "2023-03-03 10:30"
    source = source_of(
        billing_usage=[usage(), usage(end=old_timestamp)],
        query_history=[
            statement("recent", tenant="acme"),
            statement("old", start=old_timestamp, tenant="acme"),
            statement("foreign", tenant="beta"),
        ],
        warehouses=[warehouse()],
    )
    result = plans.statement_drilldown(spark, source, tenant_keys=["acme"])
    assert_rows_equal(result.select("statement_id"), [("recent",), ("old",)])
