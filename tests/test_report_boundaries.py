"""Boundary tests for the dashboard and mapping reports, with hand-computed expected values."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from costloom import plans
from tests.support.compare import assert_rows_equal
from tests.support.tables import (
    parse_time,
    tenant_mapping,
    parse_date,
    price,
    statement,
    usage,
    workspace,
)


def make_daily_usage(*quantities):
    """Build one usage row per day from 2025-01-01, skipping days whose quantity is None."""
    days = enumerate(quantities, start=1)
    return [
        usage(amount, f"2025-01-{day:02} 12:00")
        for day, amount in days
        if amount is not None
    ]


def test_moving_average_zero_fills_gaps_over_seven_day_window(spark, source_of):
    averages_df = plans.spend_moving_average(
        spark, source_of(billing_usage=make_daily_usage(14, *[None] * 6, 7))
    )
    actual_df = averages_df.select(
        F.day("usage_date"), "days_averaged", "moving_avg_usd"
    )
    assert_rows_equal(
        actual_df, [*((day, day, 14 / day) for day in range(1, 8)), (8, 7, 1.0)]
    )


@pytest.mark.parametrize(
    ("quantities", "flagged"),
    [
        ((1, 2, 3, 5), []),
        ((1, 2, 3, 5.5), [(4, 3.5)]),
        ((2, 2, 2, 99), []),
        ((1, 2, 99), []),
    ],
)
def test_anomaly_must_exceed_full_baseline_with_variance(
    spark, source_of, quantities, flagged
):
    source = source_of(billing_usage=make_daily_usage(*quantities))
    anomalies_df = plans.spend_anomaly_days(spark, source, baseline_days=3)
    assert_rows_equal(anomalies_df.select(F.day("usage_date"), "z_score"), flagged)


def test_trend_forecast_spans_gaps_and_allows_negative_values(spark, source_of):
    source = source_of(billing_usage=make_daily_usage(9, None, 3))
    forecast_df = plans.spend_trend_forecast(spark, source, horizon_days=2).drop(
        "sku_name"
    )
    assert_rows_equal(
        forecast_df,
        [
            (parse_date("2025-01-04"), -3.0, -2.0),
            (parse_date("2025-01-05"), -3.0, -5.0),
        ],
    )


def test_tagged_share_starts_weeks_on_monday_and_counts_empty_tags(spark, source_of):
    sunday = "2025-02-02 12:00"
    monday = "2025-02-03 12:00"
    rows = [usage(1, sunday, tenant=""), usage(2, sunday), usage(0, monday)]
    assert_rows_equal(
        plans.tagged_share_trend(spark, source_of(billing_usage=rows)),
        [
            (parse_date("2025-01-27"), 1, 2, Decimal("33.33"), 1),
            (parse_date("2025-02-03"), 0, 0, None, 0),
        ],
    )


def test_workspace_cost_counts_only_dbus_as_units_and_keeps_unnamed_workspaces(
    spark, source_of
):
    storage_usage = usage(5, usage_unit="GB", billing_origin_product="STORAGE")
    source = source_of(
        billing_usage=[
            usage(2),
            storage_usage,
            usage(3, workspace_id="new"),
            usage(4, workspace_id=None),
        ],
        list_prices=[price(1), price(2, usage_unit="GB")],
        workspaces=[workspace()],
    )
    assert_rows_equal(
        plans.workspace_product_cost(spark, source),
        [
            ("ws1", "First", "SQL", 2, 2, 12),
            ("ws1", "First", "STORAGE", 10, 0, 12),
            ("new", "new", "SQL", 3, 3, 3),
            (None, None, "SQL", 4, 4, 4),
        ],
    )


def test_resolver_hygiene_fans_out_ambiguous_usage_within_31_day_window(
    spark, source_of
):
    rows = [usage(1, "2025-01-17 12:00", run_as="ann"), usage(9, "2025-01-16 12:00")]
    source = source_of(
        billing_usage=[*rows, usage(5, run_as="bob")],
        tenant_key_mapping=[
            tenant_mapping(),
            tenant_mapping(tenant="beta"),
            tenant_mapping("bob", end="2025-02-16"),
        ],
    )
    assert_rows_equal(
        plans.resolver_hygiene_summary(spark, source),
        [
            ("MAPPING", 2, 2, Decimal("66.67")),
            ("FALLBACK_IDENTITY", 1, 5, Decimal("33.33")),
        ],
    )


def test_usage_ingested_after_month_end_is_late(spark, source_of):
    usage_time = "2025-01-10 12:00"
    rows = [
        usage(10, usage_time, ingestion_date=parse_date("2025-01-31")),
        usage(2, usage_time, ingestion_date=parse_date("2025-02-01")),
        usage(
            -3,
            usage_time,
            ingestion_date=parse_date("2025-02-01"),
            record_type="RETRACTION",
        ),
        usage(7, usage_time, tenant="on time"),
    ]
    restated_df = plans.late_usage_restatement(spark, source_of(billing_usage=rows))
    assert_rows_equal(
        restated_df, [(parse_date("2025-01-01"), "Untagged", 10, 2, -3, 9, 2)]
    )


def test_historical_usage_is_repriced_at_latest_open_ended_price(spark, source_of):
    prices = [
        price(1, end="2025-02-01"),
        price(2, "2025-02-01"),
        price(5, "2025-02-02"),
    ]
    impact_df = plans.price_change_impact(
        spark, source_of(billing_usage=make_daily_usage(4), list_prices=prices)
    )
    assert_rows_equal(impact_df.select("billed_usd", "current_usd"), [(4, 20)])


def test_source_cost_prefers_job_over_notebook_and_includes_failures(spark, source_of):
    job_fields = {
        "query_source": {"job_info": {"job_id": "7"}, "notebook_id": "8"},
        "executed_by": "ann",
    }
    history = [
        statement("a", 1, **job_fields),
        statement("b", 2, execution_status="CANCELED", **job_fields),
        statement("c", 5),
    ]
    source = source_of(billing_usage=[usage(8)], query_history=history)
    costs_df = plans.source_object_cost(spark, source).drop("workspace_id")
    assert_rows_equal(
        costs_df, [("JOB", "7", 2, 1, 3.0, 2.0), ("DIRECT", None, 1, 0, 5.0, 0.0)]
    )


def test_case_and_whitespace_conflicts_are_flagged_as_spelling_only(spark, source_of):
    rows = [
        usage(tenant=tag, run_as="ann")
        for tag in ("acme", " ACME", "beta", "beta", None)
    ]
    source = source_of(billing_usage=rows, tenant_key_mapping=[tenant_mapping()])
    conflicts_df = plans.tag_mapping_conflicts(spark, source)
    assert_rows_equal(
        conflicts_df,
        [(" ACME", "acme", 1, 1, 1, True), ("beta", "acme", 2, 1, 2, False)],
    )


def test_ranking_falls_back_to_statement_id_for_null_dimension(spark, source_of):
    history = [
        statement("a", 3),
        statement("b", 2, tenant="z"),
        statement("c", 1, tenant="z"),
    ]
    source = source_of(billing_usage=[usage(6)], query_history=history)
    ranked_df = plans.top_cost_by_dimension(spark, source, top_n=2)
    assert_rows_equal(
        ranked_df.filter("dimension IN ('Tenant', 'Statement Id')"),
        [
            ("Tenant", "a", 1, 3.0, 1),
            ("Tenant", "z", 2, 3.0, 2),
            ("Statement Id", "a", 1, 3.0, 1),
            ("Statement Id", "b", 2, 2.0, 1),
        ],
    )


def test_mapping_expiring_on_report_date_leaves_principal_unmapped(spark, source_of):
    history = [
        statement(name, executed_by=name) for name in ("lapsed", "new", "mapped")
    ]
    source = source_of(
        billing_usage=[usage(8)],
        query_history=[*history, statement("tagged", executed_by="new", tenant="acme")],
        tenant_key_mapping=[
            tenant_mapping("lapsed", end="2025-02-16"),
            tenant_mapping("mapped", end="2025-02-17"),
        ],
    )
    unmapped_df = plans.unmapped_principals(spark, source).select(
        "executed_by", "cost_usd", "was_mapped"
    )
    assert_rows_equal(unmapped_df, [("lapsed", 2.0, True), ("new", 2.0, False)])


def test_idle_run_ends_at_finished_statement_or_unbilled_hour(spark, source_of):
    source = source_of(
        billing_usage=[usage(hour, f"{hour}:30") for hour in (10, 11, 12, 13, 15)],
        query_history=[
            statement("a", execution_status="FAILED"),
            statement("b", start="12:59"),
        ],
    )
    idle_runs_df = plans.warehouse_idle_runs(spark, source).select(
        "first_hour", "idle_hours", "idle_usd"
    )
    assert_rows_equal(
        idle_runs_df,
        [
            (parse_time("10:00"), 2, 21),
            (parse_time("13:00"), 1, 13),
            (parse_time("15:00"), 1, 15),
        ],
    )
