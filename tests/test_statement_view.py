"""Tests for the statement page's filters and selectors against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from functools import partial

import pytest

from costloom import ALL, ALL_DATES, DateRange, crosscheck, jobs, plans
from costloom.plans.statements.detail import GROUP_COLUMNS, RANK_COLUMNS
from tests.support.compare import assert_rows_equal, run_reference_sql, connect_duckdb
from tests.support.tables import statement, usage, warehouse

COST = "query_attributed_dollars_estimation"
UNITS = "query_attributed_dbus_estimation"
FILTERED_COLUMNS = {
    "workspace_ids": "workspace_id",
    "warehouse_ids": "warehouse_id",
    "tenant_keys": "tenant_key",
    "statement_ids": "statement_id",
}
CHECKED_COLUMNS = [
    "statement_id",
    "cost_rank",
    "is_warehouse_deleted",
    "group_key_value",
    "time_agg_key",
    "query_attributed_dollars_with_discount",
    UNITS,
    "fully_loaded_min_usd",
    "fully_loaded_max_usd",
    "fully_loaded_min_dbus",
    "fully_loaded_max_dbus",
]


def naive_page(source: str, options: dict) -> list[tuple]:
    def matches_filter(option, value):
        return option not in options or value in options[option]

    def get_rank_key(row):
        key = row[RANK_COLUMNS[options.get("rank_by", "Statement Id")]]
        return row["statement_id"] if key is None else key

    costs = connect_duckdb(source).sql(crosscheck.statements()["cost_per_query"])
    rows = [
        dict(zip(costs.columns, values, strict=True)) for values in costs.fetchall()
    ]
    for option, column in FILTERED_COLUMNS.items():
        rows = [row for row in rows if matches_filter(option, row[column])]

    totals = Counter()
    for row in rows:
        totals[get_rank_key(row)] += row[COST]
    top_n = options.get("top_n", 25)
    top_keys = sorted(totals, key=lambda key: (-totals[key], key))[
        : None if top_n == "all" else top_n
    ]

    latest_states_sql = """
        SELECT workspace_id, warehouse_id, warehouse_name_display, wh_status FROM newest_states
    """
    states = {
        state[:2]: state[2:] for state in run_reference_sql(source, latest_states_sql)
    }
    time_format = (
        "%Y-%m-%d %H:00:00" if options.get("time_level") == "HOUR" else "%Y-%m-%d"
    )
    page = []
    for row in rows:
        name, status = states.get(
            (row["workspace_id"], row["warehouse_id"]), (None, None)
        )
        if (
            status
            and matches_filter("warehouse_names", name)
            and get_rank_key(row) in top_keys
        ):
            rank = top_keys.index(get_rank_key(row)) + 1
            group_key = row.get(
                GROUP_COLUMNS[options.get("group_by", "Warehouse Name")], name
            )
            time_key = row["start_time"].strftime(time_format)
            net_cost = row[COST] * (1 - options.get("discount", 0))
            page.append(
                (
                    row["statement_id"],
                    rank,
                    status,
                    group_key,
                    time_key,
                    net_cost,
                    row[UNITS],
                )
            )
    *_, dollars, dbus = zip(*page, strict=True)
    return [(*row, min(dollars), max(dollars), min(dbus), max(dbus)) for row in page]


@pytest.mark.parametrize(
    ("session", "options"),
    [
        ("spark", {}),
        (
            "spark",
            {
                "top_n": "all",
                "group_by": "Client",
                "time_level": "HOUR",
                "discount": 0.15,
            },
        ),
        ("spark", {"rank_by": "Executed By", "top_n": 4, "group_by": "Tenant"}),
        ("spark", {"rank_by": "Source Type", "top_n": 2, "group_by": "Object Id"}),
        (
            "spark",
            {
                "statement_ids": [f"s{n:04}" for n in range(40)],
                "group_by": "Workspace Id",
            },
        ),
        ("large", {"rank_by": "Object Id", "top_n": "all", "group_by": "User"}),
        ("large", {"rank_by": "Tenant", "top_n": 3, "warehouse_ids": ["w1", "w2"]}),
        (
            "large",
            {
                "top_n": 7,
                "workspace_ids": ["ws1"],
                "tenant_keys": ["robot", "acme", ""],
            },
        ),
        (
            "large",
            {"top_n": 300, "warehouse_names": ["Namesake (id:5d0c7a41e9b3f268)"]},
        ),
    ],
)
def test_page_matches_brute_force_reference(request, awkward, session, options):
    page_df = plans.statement_detail_page(
        request.getfixturevalue(session), awkward, **options
    )
    assert_rows_equal(page_df.select(CHECKED_COLUMNS), naive_page(awkward, options))


def test_page_renders_dollar_and_dbu_data_bars(spark, source_of):
    history = [statement("a", 1), statement("b", 2), statement("c", 5)]
    source = source_of(
        billing_usage=[usage(8000)], query_history=history, warehouses=[warehouse()]
    )
    row = (
        plans.statement_detail_page(spark, source, discount=0.5)
        .filter("cost_rank = 2")
        .first()
    )
    assert (
        "width:25.0%;height:100%;background:#FF3621" in row.allocated_dollars_bar_html
    )
    assert ">1,000.00<" in row.allocated_dollars_bar_html
    assert "width:25.0%;height:100%;background:#2166CB" in row.allocated_dbus_bar_html
    assert ">2,000.00<" in row.allocated_dbus_bar_html

    bars_df = plans.statement_data_bars(spark, source, in_units=True)
    assert (
        bars_df.filter("statement_id = 'b'").first().bar_html
        == row.allocated_dbus_bar_html
    )


def test_top_n_hour_pruning_preserves_ties_and_refunds(large, source_of):
    source = source_of(
        billing_usage=[
            usage(-100, "08:30"),
            usage(-5, "09:30"),
            usage(3),
            usage(3, "11:30"),
        ],
        query_history=[
            statement("light in a refund", 1, "08:00"),
            statement("heavy in a refund", 99, "08:00"),
            statement("alone in a refund", 1, "09:00"),
            statement("tie b", 1, "10:00"),
            statement("tie a", 1, "11:00"),
        ],
        warehouses=[warehouse()],
    )
    expected_ranks = [("tie a", 1), ("tie b", 2), ("light in a refund", 3)]
    for top_n in (0, 1, 3):
        actual_df = plans.statement_detail(large, source, top_n=top_n)
        assert_rows_equal(
            actual_df.select("statement_id", "cost_rank"), expected_ranks[:top_n]
        )


def test_drilldown_filters_by_current_warehouse_name_and_full_days(spark, source_of):
    source = source_of(
        billing_usage=[usage(8, "23:45")],
        query_history=[
            statement("a", 1, "23:30", tenant="acme"),
            statement("b", 3, "23:30"),
        ],
        warehouses=[
            warehouse(name="Before", changed="2023-01-01"),
            warehouse(name="Now"),
        ],
    )

    def run_drilldown(**overrides):
        filters = {
            "workspace_ids": ALL,
            "warehouse_names": ALL,
            "tenant_keys": ALL,
        } | overrides
        dates = DateRange.parse("2025-02-03..2025-02-03")
        df = plans.statement_drilldown(spark, source, dates=dates, **filters)
        return df.select("tenant_key", "cost_usd")

    assert_rows_equal(run_drilldown(), [("acme", 2.0), (None, 6.0)])
    assert_rows_equal(
        run_drilldown(warehouse_names=["Now (id:w1)"], tenant_keys=["acme"]),
        [("acme", 2.0)],
    )
    assert_rows_equal(
        run_drilldown(statement_ids=["b"], warehouse_ids=["w1"]), [(None, 6.0)]
    )
    assert_rows_equal(run_drilldown(warehouse_names=["Before (id:w1)"]), [])


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.cost_per_query_table, "cost_per_query"),
        (partial(jobs.cost_per_query_refresh, all_columns=True), "statement_costs"),
    ],
)
def test_reports_from_stored_costs_match_recomputed_results(
    spark, awkward, target, job, table
):
    job(spark, awkward, target=target)
    warehouses_only_source = {
        "warehouses": spark.read.parquet(f"{awkward}/warehouses.parquet")
    }
    costs_path = f"{target}/{table}"
    for report in (
        plans.statement_detail_page,
        plans.statement_drilldown,
        plans.cost_by_group_key,
    ):
        actual_df = report(
            spark, warehouses_only_source, dates=ALL_DATES, stored_costs=costs_path
        )
        assert_rows_equal(actual_df, report(spark, awkward, dates=ALL_DATES))
