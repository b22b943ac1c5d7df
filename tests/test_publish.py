"""Tests for catalog publishing, including visibility from other Spark sessions."""

from __future__ import annotations

import pytest

from costloom import DateRange, jobs, plans, tables_in
from tests.support.compare import assert_rows_equal
from tests.support.tables import tenant_mapping, parse_date, statement, usage


def test_republish_is_visible_to_other_sessions_without_duplicates(
    spark, awkward, source_of
):
    for source in (
        source_of(billing_usage=[usage()], query_history=[statement("stale")]),
        awkward,
    ):
        jobs.catalog_publish(spark.newSession(), source, schema="rerun")

    reader_session = spark.newSession()
    resolver_df = plans.usage_tenant_resolver(spark, awkward)
    assert (
        reader_session.table("rerun.v_tenant_key_resolver").dtypes == resolver_df.dtypes
    )
    assert_rows_equal(reader_session.table("rerun.v_tenant_key_resolver"), resolver_df)
    recent_costs_df = plans.cost_per_query(spark, awkward, dates=DateRange.trailing())
    assert_rows_equal(reader_session.table("rerun.cpq_core"), recent_costs_df)


def test_shared_filters_apply_to_dashboard_datasets(spark, source_of):
    rows = [
        usage(1),
        usage(2, warehouse="w2", workspace_id="ws2"),
        usage(4, "2024-01-05 10:30"),
    ]
    source_dir = source_of(
        billing_usage=rows, tenant_key_mapping=[tenant_mapping()] * 2
    )
    usage_df = spark.read.parquet(f"{source_dir}/billing_usage.parquet")
    source = tables_in(source_dir) | {"billing_usage": usage_df}
    filters = {"grain": "Month", "workspace_ids": ["ws1"], "warehouse_ids": ["w2"]}
    jobs.catalog_publish(spark, source, schema="filtered", **filters)

    costs_df = spark.table("filtered.workspace_product_cost")
    assert_rows_equal(
        costs_df.select("time_key", "cost_usd"), [(parse_date("2025-02-01"), 1)]
    )
    assert_rows_equal(
        spark.table("filtered.warehouse_sizing_flags").select("warehouse_id"), [("w2",)]
    )
    assert spark.table("filtered.v_tenant_key_resolver").count() == 3
    assert spark.table("filtered.tenant_key_mapping").count() == 2


def test_publish_does_not_overwrite_table_it_does_not_own(spark, source_of):
    spark.sql("CREATE SCHEMA taken")
    spark.range(3).write.saveAsTable("taken.tenant_key_mapping")
    with pytest.raises(ValueError, match="left as it is"):
        jobs.catalog_publish(spark, source_of(), schema="taken")
    assert spark.table("taken.tenant_key_mapping").count() == 3
