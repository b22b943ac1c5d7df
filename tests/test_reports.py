"""Tests for report parameters and business rules, mostly on small, hand-checkable inputs."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import day

from costloom import DateRange, crosscheck, jobs, plans, tables_in
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_rows_equal,
    run_reference_sql,
)
from tests.support.tables import (
    parse_time,
    tenant_mapping,
    parse_date,
    price,
    statement,
    usage,
    warehouse,
)


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_hourly_cost_is_allocated_by_compute_time(spark, source_of):
    source = source_of(
        billing_usage=[usage(6, "10:00"), usage(6, "10:59"), usage(5, "11:00")],
        query_history=[
            statement("tasks", 300, execution_duration_ms=9),
            statement(
                "no task time",
                None,
                execution_duration_ms=100,
                execution_status="FAILED",
            ),
            statement("no time", None),
            statement("weightless hour", 0, "11:30"),
            statement("unbilled hour", 50, "12:00"),
            statement("elsewhere", 50, warehouse=None),
        ],
    )
    costs_df = plans.cost_per_query(spark, source)
    assert_rows_equal(
        costs_df.select("statement_id", "query_attributed_dollars_estimation"),
        [
            ("tasks", 9.0),
            ("no task time", 3.0),
            ("no time", 0.0),
            ("weightless hour", 0.0),
        ],
    )


def test_usage_ending_at_price_change_is_charged_twice_and_audited(spark, source_of):
    source = source_of(
        billing_usage=[usage(10, "11:00")],
        list_prices=[
            price(2, end="11:00"),
            price(3, "11:00"),
            price(7, currency_code="EUR"),
        ],
    )
    assert_rows_equal(
        plans.warehouse_cost(spark, source).select("cost_usd", "dbus"), [(50, 20)]
    )
    audit_df = plans.usage_pricing_audit(spark, source)
    assert_rows_equal(
        audit_df.select("finding", "quantity", "excess_usd"),
        [("SEVERAL_PRICES", 10, 20)],
    )


def test_warehouse_cost_applies_date_range_grain_and_id_filters(spark, awkward):
    costs_df = plans.warehouse_cost(
        spark,
        awkward,
        dates=DateRange.parse("2024-12-31..2025-01-31"),
        grain="Quarter",
        workspace_ids=["ws1", "ws2"],
        warehouse_ids=["w1", "unlisted"],
    )
    expected = run_reference_sql(
        awkward,
        """
        SELECT date_trunc('quarter', usage_date)::DATE, warehouse_id, workspace_id, sku_name,
            sum(usd)
        FROM charged
        WHERE on_warehouse AND usage_date BETWEEN '2024-12-31' AND '2025-01-31'
            AND workspace_id IN ('ws1', 'ws2') AND warehouse_id IN ('w1', 'unlisted')
        GROUP BY ALL
        """,
    )
    columns = ["time_key", "warehouse_id", "workspace_id", "sku_name", "cost_usd"]
    assert_rows_equal(costs_df.select(columns), expected)


@pytest.mark.parametrize("report", [plans.cost_per_query])
def test_warehouse_filter_matches_filtering_the_output(spark, awkward, report):
    filtered_df = report(spark, awkward, warehouse_ids=["w2"])
    assert_rows_equal(filtered_df, report(spark, awkward).filter("warehouse_id = 'w2'"))


def test_top_n_tenants_breaks_ties_by_name(spark, source_of):
    costs = {"b": 5, "a": 5, "c": 1, None: 3, "Untagged": 3}
    source = source_of(
        billing_usage=[usage(cost, tenant=tag) for tag, cost in costs.items()]
    )
    top_tenants_df = plans.tenant_cost_by_tag(spark, source, top_n=2, grain="Year")
    year = parse_date("2025-01-01")
    assert_rows_equal(
        top_tenants_df.select("time_key", "tenant", "is_tagged", "cost_usd"),
        [
            (year, "Untagged", 0, 3),
            (year, "Untagged", 1, 3),
            (year, "a", 1, 5),
            (year, "Other (not top-N)", 1, 6),
        ],
    )


def test_untagged_spend_computes_percentages_per_period(spark, source_of):
    rows = [usage(1, "2025-01-10 12:00", tenant=""), usage(2, run_as="ann"), usage(5)]
    spend_df = plans.untagged_spend(
        spark, source_of(billing_usage=rows), grain="Quarter"
    )
    assert_rows_equal(
        spend_df.select("resolution_method", "pct_of_total"),
        [("TAG", 12.5), ("IDENTITY_FALLBACK", 25), ("UNATTRIBUTABLE", 62.5)],
    )


def test_vm_cost_applies_only_to_non_serverless_warehouses(spark, source_of):
    end_times = ["10:30", "11:30", "12:30"]
    source = source_of(
        billing_usage=[
            usage(1, end, warehouse=name) for name in ("w1", "w2") for end in end_times
        ],
        query_history=[
            statement("billed"),
            statement("hides an idle hour", start="18:00"),
        ],
        warehouses=[warehouse("w1"), warehouse("w2", warehouse_type="PRO_SERVERLESS")],
    )
    totals_df = plans.serverless_vs_classic(
        spark, source, node_hour_rate=Decimal("0.333")
    )
    estimate_columns = [
        "estimated_idle_hours",
        "estimated_idle_vm_cost_usd",
        "total_estimated_cost_usd",
    ]
    assert_rows_equal(
        totals_df.select("warehouse_id", *estimate_columns),
        [("w1", 1, Decimal("1.67"), 8), ("w2", 3, 0, 3)],
    )


@pytest.mark.parametrize(
    ("limits", "flag"),
    [
        ({"max_queued_share": 0.29, "max_idle_share": 0.5}, "OK"),
        ({"max_queued_share": 0.28}, "UPSIZE"),
        ({"max_queued_share": 0.29, "max_spilled_share": 0.0}, "UPSIZE"),
        ({"max_queued_share": 0.29, "max_idle_share": 0.49}, "DOWNSIZE"),
    ],
)
def test_sizing_thresholds_must_be_strictly_exceeded(spark, source_of, limits, flag):
    history = [
        statement(
            f"s{n}", waiting_at_capacity_duration_ms=29 - n, spilled_local_bytes=1 - n
        )
        for n in range(100)
    ]
    source = source_of(
        billing_usage=[usage(), usage(end="15:30")], query_history=history
    )
    assert (
        plans.warehouse_sizing_flags(spark, source, **limits).first().sizing_flag
        == flag
    )


def test_as_of_join_keeps_historical_tenant_for_remapped_principal(spark, source_of):
    source = source_of(
        billing_usage=[
            usage(1, "2025-01-31 12:00", run_as="ann"),
            usage(2, run_as="ann"),
        ],
        tenant_key_mapping=[
            tenant_mapping("ann", "old", end="2025-02-03"),
            tenant_mapping("ann", "new", start="2025-02-03"),
        ],
    )
    columns = ["usage_quantity", "tenant_key"]
    assert_rows_equal(
        plans.usage_tenant_as_of(spark, source).select(columns),
        [(1, "old"), (2, "new")],
    )
    assert_rows_equal(
        plans.usage_tenant_resolver(spark, source).select(columns),
        [(1, "new"), (2, "new")],
    )
    active_df = plans.active_tenant_mapping(
        spark, source, report_date=parse_date("2025-02-02")
    )
    assert_rows_equal(active_df.select("tenant_id"), [("old",), ("new",)])


@pytest.mark.parametrize("name", ["usage_tenant_as_of", "mapping_reattribution_impact"])
def test_long_mapping_history_matches_reference_sql(large, source_of, name):
    rng = Random(7)
    tables = make_edge_case_tables()
    for i in range(600):
        start = parse_date("2024-09-01") + timedelta(days=rng.randrange(200))
        end = rng.choice(
            [start + timedelta(days=rng.randrange(-1, 3))] * 30 + [None, date.max]
        )
        tables["tenant_key_mapping"].append(
            tenant_mapping("robot", f"t{i % 7}", start, end)
        )
    source = source_of(**tables)
    assert_matches_sql(
        getattr(plans, name)(large, source), source, crosscheck.statements()[name]
    )


@pytest.mark.parametrize("report", [plans.cost_per_query])
def test_mapped_on_enables_tenant_mapping(spark, source_of, report):
    source = source_of(
        billing_usage=[usage()],
        query_history=[
            statement("a", executed_by="ann"),
            statement("b", executed_by="bob"),
        ],
        tenant_key_mapping=[tenant_mapping("ann", "acme")] * 2,
    )
    tenants_df = report(spark, source, mapped_on=parse_date("2025-02-16")).select(
        "tenant_key"
    )
    assert_rows_equal(tenants_df, [("acme",), ("bob",)])


def test_republishing_resolver_replaces_view(spark, source_of):
    for tenant in ("first", "second"):
        source = source_of(billing_usage=[usage(tenant=tenant)])
        plans.usage_tenant_resolver(spark, source, view="owners")
    assert_rows_equal(spark.sql("SELECT tenant_key FROM owners"), [("second",)])


def test_self_checks_use_report_date(spark, source_of):
    source = source_of(
        billing_usage=[
            usage(2, "2024-05-01 10:30"),
            usage(40, "2024-04-30 10:30", tenant="acme"),
        ],
        query_history=[
            statement("late on the last day", start="2024-05-31 23:59", tenant="acme")
        ],
    )
    assert_rows_equal(
        plans.self_check_run(spark, source, report_date=parse_date("2024-05-31")),
        [
            (1, "billing_total_sql_warehouses", 2),
            (2, "UNATTRIBUTABLE", 100),
            (3, "orphaned_query_count", 1),
            (4, "QUERY_TAG", 100),
        ],
    )


@pytest.mark.parametrize(("idle", "within_target"), [("0.999999", True), ("1", False)])
def test_allocation_target_requires_delta_under_one_percent(
    spark, source_of, idle, within_target
):
    rows = [usage(99), usage(idle, "15:30")]
    source = source_of(billing_usage=rows, query_history=[statement("a")])
    check_df = plans.billed_vs_allocated_check(spark, source)
    actual_df = check_df.select("allocated_usd", "delta_pct", "within_target")
    assert_rows_equal(actual_df, [(99.0, 1, within_target)])


def test_long_statement_is_allocated_cost_for_each_overlapping_hour(spark, source_of):
    source = source_of(
        billing_usage=[usage(10, "10:30"), usage(30, "11:30")],
        query_history=[
            statement("long", 300, "10:30", end_time=parse_time("12:00")),
            statement("short", 100),
        ],
    )
    costs_df = plans.overlap_weighted_query_cost(spark, source).drop("warehouse_id")
    assert_rows_equal(costs_df, [("long", 2, 35.0), ("short", 1, 5.0)])


def test_shorter_auto_stop_timeout_reduces_uptime_and_adds_starts(spark, source_of):
    history = [
        statement("a", start="10:00", end_time=parse_time("10:10")),
        statement("b", start="10:30"),
    ]
    source = source_of(
        billing_usage=[usage(6), usage(9, warehouse="idle")], query_history=history
    )
    assert_rows_equal(
        plans.auto_stop_comparison(spark, source, timeout_minutes=[30, 10]),
        [
            ("w1", 10, 2, 0.5, 6, 3.0, 3.0),
            ("w1", 30, 1, 1.0, 6, 6.0, 0.0),
            ("idle", 10, 0, 0.0, 9, 0.0, 9.0),
            ("idle", 30, 0, 0.0, 9, 0.0, 9.0),
        ],
    )


def test_serverless_estimate_charges_only_active_metered_time(spark, source_of):
    source = source_of(
        billing_usage=[
            usage(6),
            usage(6, "10:45"),
            usage(10, warehouse="fast", sku_name="FAST"),
        ],
        list_prices=[price(1), price(2, sku_name="FAST")],
        warehouses=[warehouse("fast", warehouse_type="PRO_SERVERLESS")],
        query_history=[
            statement("begins unmetered", start="09:00", end_time=parse_time("10:10")),
            statement("overlapping", start="10:05", end_time=parse_time("10:15")),
            statement("inverted", start="10:40", end_time=parse_time("10:20")),
            statement("unended", start="10:20"),
        ],
    )
    estimate_df = plans.serverless_migration_estimate(
        spark, source, warehouse_ids=["w1"]
    )
    assert_rows_equal(estimate_df, [("w1", 12, 12, 0.75, 0.25, 8.0, 4.0)])


def test_queue_time_is_attributed_to_concurrent_statements(spark, source_of):
    history = [
        statement(
            "waits",
            start="10:00",
            tenant="meek",
            waiting_at_capacity_duration_ms=240_000,
        ),
        statement(
            "long", start="09:00", end_time=parse_time("10:02:30"), tenant="loud"
        ),
        statement("short", start="10:01", end_time=parse_time("10:02"), tenant="loud"),
        statement("own", start="10:01", end_time=parse_time("10:02"), tenant="meek"),
        statement(
            "ends as it starts",
            start="09:00",
            end_time=parse_time("10:00"),
            tenant="early",
        ),
        statement(
            "elsewhere", start="10:00", end_time=parse_time("11:00"), warehouse="w2"
        ),
    ]
    contention_df = plans.tenant_queue_contention(
        spark, source_of(query_history=history)
    )
    assert_rows_equal(
        contention_df.drop("warehouse_id", "waiting_tenant"),
        [("loud", 1, 130_000.0), ("meek", 1, 20_000.0), (None, 1, 90_000.0)],
    )


def test_cost_change_is_decomposed_into_volume_price_and_mix(spark, source_of):
    source = source_of(
        billing_usage=[
            usage(10, "2025-01-10 12:00"),
            usage(15),
            usage(4, sku_name="NEW"),
        ],
        list_prices=[
            price(1, end="2025-01-20"),
            price(2, "2025-01-20"),
            price(1, sku_name="NEW"),
        ],
    )
    causes_df = plans.tenant_cost_change_causes(spark, source)
    assert_rows_equal(causes_df, [("Untagged", 10, 34, 5.0, 15.0, 4.0)])


def test_suggests_mappings_only_for_consistently_tagged_unmapped_principals(
    spark, source_of
):
    tags_by_principal = {
        "ann": ["acme"] * 4 + ["beta", None],
        "robot": ["acme", "beta"] * 4 + [None],
        "bob": ["acme"] * 4 + [None],
        "cy": ["no such tenant"] * 4 + [None],
    }
    history = [
        statement(f"{principal}{i}", tenant=tag, executed_by=principal)
        for principal, tags in tags_by_principal.items()
        for i, tag in enumerate(tags)
    ]
    source = source_of(
        query_history=history, tenant_key_mapping=[tenant_mapping("bob", "acme")]
    )
    suggestions_df = plans.mapping_suggestions(spark, source).drop("notes")
    assert_rows_equal(
        suggestions_df,
        [("ann", "GROUP", "acme", None, parse_date("2025-02-03"), None, 1, 5, 4)],
    )


def test_suggestions_load_into_existing_mapping(spark, source_of, target):
    principals = ["lapsed", "new@example.com", "00000000-0000-4000-8000-000000000abc"]
    history = [
        statement(f"{principal}{i}", tenant=tag, executed_by=principal)
        for principal in principals
        for i, tag in enumerate(["acme"] * 3 + [None])
    ]
    expired_mapping = tenant_mapping("lapsed", end="2025-02-10", principal_type="SP")
    source = source_of(query_history=history, tenant_key_mapping=[expired_mapping])
    jobs.tenant_mapping_load(spark, source, target=target)

    suggestions_source = tables_in(source) | {
        "tenant_key_mapping": plans.mapping_suggestions(spark, source)
    }
    report_df = jobs.tenant_mapping_load(spark, suggestions_source, target=target)
    assert_rows_equal(
        report_df.select("principal_type", day("effective_from"), "status"),
        [("SP", 10, "LOADED"), ("USER", 3, "LOADED"), ("SP", 3, "LOADED")],
    )


def test_orphaned_query_causes_reconcile_with_self_check(spark, awkward):
    orphan_count = total(plans.orphaned_query_causes(spark, awkward), "statements")
    assert orphan_count == plans.orphaned_query_check(spark, awkward).first()[0]


def test_orphaned_queries_are_classified_by_cause(spark, source_of):
    history = [
        statement("billed", 1, "11:15"),
        statement("usage ends on the hour", 2, "10:45"),
        statement("usage missing", 4, "09:00"),
        statement("not metered", 8, warehouse="w2"),
    ]
    source = source_of(billing_usage=[usage(end="11:00")], query_history=history)
    assert_rows_equal(
        plans.orphaned_query_causes(spark, source).select("cause", "compute_ms"),
        [("BILLED_NEXT_HOUR", 2), ("UNBILLED_HOUR", 4), ("NEVER_BILLED", 8)],
    )


def test_tag_audit_flags_invalid_tenant_tags(spark, source_of):
    rows = [usage(tenant=tag) for tag in ("acme", None, " ACME", " ", "nobody")]
    rows.append(usage(custom_tags={"Tenant": "acme"}))
    source = source_of(
        billing_usage=rows, tenant_key_mapping=[tenant_mapping(tenant="acme")]
    )
    assert_rows_equal(
        plans.tenant_tag_audit(spark, source).select("tag", "finding", "likely_tenant"),
        [
            (" ACME", "MISSPELT", "acme"),
            (" ", "BLANK", None),
            ("nobody", "UNKNOWN_TENANT", None),
            ("acme", "WRONG_KEY", "acme"),
        ],
    )


def test_charge_matches_at_most_one_retraction(spark, source_of):
    charge = usage(5)
    retraction = usage(-5, record_type="RETRACTION")
    rows = [charge, charge, retraction, retraction, usage(-5, record_type="RETRACTION")]
    audit_df = plans.usage_retraction_audit(spark, source_of(billing_usage=rows))
    assert_rows_equal(
        audit_df.select("retractions", "unmatched", "unmatched_quantity"), [(2, 1, 5)]
    )
