"""Tests that the approximate reports stay within their error bounds against exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta
from random import Random

import pytest

from costloom import plans
from tests.support.awkward import make_edge_case_tables
from tests.support.compare import run_reference_sql, collect_rows
from tests.support.tables import parse_time, statement, usage, write_tables


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Edge-case tables extended to a cardinality too high for any sketch to be exact."""
    rng = Random(5)
    tables = make_edge_case_tables()
    start_times = [parse_time("10:15") + timedelta(days=day) for day in range(-4, 4)]
    tables["billing_usage"] += [usage(100, start) for start in start_times]
    for i in range(60_000):
        dashboard_id = int(rng.paretovariate(0.6)) if i % 3 == 0 else i
        row = statement(
            f"many{i}",
            int(rng.lognormvariate(7, 2)),
            rng.choice(start_times),
            tenant=rng.choice(["acme", f"tenant{rng.randrange(3000)}"]),
            executed_by=f"user{rng.randrange(40_000)}",
            query_source={"dashboard_id": f"d:{dashboard_id}"},
            total_duration_ms=int(rng.lognormvariate(7, 2)),
        )
        tables["query_history"].append(row)
    return write_tables(tmp_path_factory.mktemp("crowded"), **tables)


def index_by_key(rows, key_length):
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_within_rank_error(sorted_values, estimate, quantile, relative_error):
    min_rank = bisect_left(sorted_values, estimate) + 1
    max_rank = bisect_right(sorted_values, estimate)
    assert min_rank <= max_rank, "the estimate is not one of the values"
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_latency_percentiles(spark, crowded):
    exact_sql = """
        SELECT warehouse_id, date_trunc('week', start_time)::DATE,
            list_sort(list(total_duration_ms))
        FROM executed WHERE warehouse_id IS NOT NULL AND total_duration_ms IS NOT NULL GROUP BY ALL
    """
    expected = index_by_key(run_reference_sql(crowded, exact_sql), 2)
    actual = index_by_key(
        collect_rows(plans.approx_warehouse_latency(spark, crowded)), 2
    )
    assert actual.keys() == expected.keys()
    for key, (statement_count, max_duration, *estimates) in actual.items():
        (values,) = expected[key]
        assert (statement_count, max_duration, estimates) == (
            len(values),
            values[-1],
            sorted(estimates),
        )
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99), strict=True):
            assert_within_rank_error(values, estimate, quantile, 0.005)


def test_cost_percentiles(spark, crowded):
    exact_sql = "SELECT tenant_key, list_sort(list(usd)) FROM costed GROUP BY ALL"
    expected = index_by_key(run_reference_sql(crowded, exact_sql), 1)
    actual = index_by_key(
        collect_rows(plans.approx_tenant_query_cost(spark, crowded)), 1
    )
    assert actual.keys() == expected.keys()
    for key, (statement_count, mean, median, p95) in actual.items():
        (values,) = expected[key]
        assert (statement_count, mean) == (
            len(values),
            pytest.approx(sum(values) / len(values)),
        )
        assert median <= p95
        assert_within_rank_error(values, median, 0.5, 0.005)
        assert_within_rank_error(values, p95, 0.95, 0.005)


def test_distinct_counts(spark, crowded):
    exact_sql = """
        SELECT grain, date_trunc(grain, start_time)::DATE, workspace_id,
            count(*), count(DISTINCT executed_by), count(DISTINCT tag)
        FROM executed, (SELECT unnest(['Day', 'Week', 'Month']) AS grain) GROUP BY ALL
    """
    expected = index_by_key(run_reference_sql(crowded, exact_sql), 3)
    actual = index_by_key(
        collect_rows(plans.approx_active_principals(spark, crowded)), 3
    )
    assert actual.keys() == expected.keys()
    for key, (statement_count, *distinct_counts) in expected.items():
        assert actual[key][0] == statement_count
        assert actual[key][1:] == pytest.approx(distinct_counts, rel=0.05)


def test_distinct_counts_include_empty_strings_and_exclude_nulls(spark, source_of):
    source = source_of(query_history=[statement("a", executed_by="")])
    counts_df = plans.approx_active_principals(spark, source).select(
        "principals", "tenants"
    )
    assert set(collect_rows(counts_df)) == {(1, 0)}


@pytest.mark.parametrize("min_share", [0.001, 0.02])
def test_busiest_sources(spark, crowded, min_share):
    exact_sql = """
        SELECT query_source_type, query_source_id, count(*)
        FROM executed WHERE query_source_type <> 'DIRECT' GROUP BY ALL
    """
    counts = {row[:2]: row[2] for row in run_reference_sql(crowded, exact_sql)}
    threshold = min_share * sum(counts.values())
    actual = index_by_key(
        collect_rows(plans.approx_busiest_sources(spark, crowded, min_share=min_share)),
        2,
    )
    assert (
        actual.keys()
        >= {key for key, count in counts.items() if count >= threshold}
        != set()
    )
    for key, (estimate, total) in actual.items():
        assert total == sum(counts.values())
        assert max(threshold, counts[key]) <= estimate < counts[key] + threshold / 3


@pytest.mark.parametrize(
    "name", [name for name in plans.__all__ if name.startswith("approx_")]
)
def test_empty_query_history_returns_no_rows(spark, source_of, name):
    assert collect_rows(getattr(plans, name)(spark, source_of())) == []
