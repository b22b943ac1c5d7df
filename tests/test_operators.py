"""Tests that compare the distributed operators with plain Python on inputs with a hot key."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from costloom.operators import ranking
from costloom.operators.changes import as_of_join
from costloom.operators.components import connected_components
from costloom.operators.intervals import (
    compute_daily_peak_concurrency,
    merge_sessions,
    split_by_hour,
)
from costloom.operators.joins import lookup_join, split_by_hot_keys
from costloom.operators.series import fill_calendar, get_value_range
from costloom.operators.summaries import compute_exact_percentiles
from costloom.operators.warehouses import extract_warehouse_ids
from tests.support.compare import assert_rows_equal
from tests.support.tables import parse_time, parse_date


def make_df(spark, columns: str, rows: list[tuple]):
    values = dict(zip(columns.split(), zip(*rows, strict=True), strict=True))
    df = spark.createDataFrame(pa.table(values)).repartition(5)
    timestamp_columns = [name for name, dtype in df.dtypes if dtype == "timestamp"]
    return df.withColumns(
        {name: col(name).cast("timestamp_ntz") for name in timestamp_columns}
    )


def time_at_minute(minutes: float):
    return parse_time("23:00") + timedelta(minutes=minutes)


@pytest.fixture
def facts(large):
    """Return skewed rows: a third are duplicates with key 0 and about a tenth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 7 > 0 THEN id % 500 END AS key"
    return large.range(0, 30_000, 1, 24).selectExpr(key_expr)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(large, facts, how):
    lookup_df = large.range(400).selectExpr("id % 300 AS key", "id AS value")
    assert_rows_equal(
        lookup_join(facts, lookup_df, ["key"], how), facts.join(lookup_df, "key", how)
    )


def test_salting_spreads_duplicate_hot_key_rows_across_partitions(large, facts):
    large.conf.set("spark.sql.shuffle.partitions", 16)
    joined_df = lookup_join(
        facts, large.range(500).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_stats_df = joined_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("value")
    )
    assert max(stats["rows"] for stats in partition_stats_df.collect()) < 30_000 / 6


def test_salted_join_recovers_from_lost_shuffle_output(large, facts):
    lookup_df = large.range(500).selectExpr("id AS key", "id AS value")
    joined_rdd = lookup_join(facts, lookup_df, ["key"]).rdd
    sc = large.sparkContext
    partitions = list(range(joined_rdd.getNumPartitions()))

    rows_before = sc.runJob(joined_rdd, list, partitions[::2])
    # Unregister the executor's shuffle output, as Spark does when an executor is lost.
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rows_after = sc.runJob(joined_rdd, list, partitions[1::2])

    assert rows_before and rows_after
    assert_rows_equal(facts.join(lookup_df, "key", "left"), rows_before + rows_after)


def test_lookup_join_rejects_join_type_incompatible_with_salting(facts):
    with pytest.raises(ValueError, match="full"):
        lookup_join(facts, facts, ["key"], "full")


def test_rows_are_numbered_within_groups_across_partitions(large):
    rng = Random(1)
    rows = [
        (rng.choice("aaab"), rng.choice([0, 0, rng.random()]), n) for n in range(900)
    ]
    expected = [
        (*row, row_number)
        for group in "ab"
        for row_number, row in enumerate(
            sorted(row for row in rows if row[0] == group), start=1
        )
    ]
    unsorted_df = make_df(large, "team cost id", rows)
    assert_rows_equal(
        ranking.with_row_number(unsorted_df, ["cost", "id"], "n", ["team"]), expected
    )


@pytest.mark.parametrize(
    ("top_n", "kept"), [(0, 0), (3, 3), (1200, 1200), ("all", 1500)]
)
def test_top_n_is_consistent_between_heap_and_sort(spark, top_n, kept):
    top_df = ranking.get_top_n(spark.range(0, 1500, 1, 4), top_n, [desc("id")], "place")
    assert_rows_equal(top_df, [(1500 - rank, rank) for rank in range(1, kept + 1)])


@pytest.mark.parametrize("top_n", [2, 1100])
def test_top_n_per_group_is_consistent_between_heap_and_sort(spark, top_n):
    df = spark.range(0, 3000, 1, 4).selectExpr("id % 2 AS team", "id")
    top_df = ranking.get_top_n(df, top_n, ["id"], "place", within=["team"])
    assert_rows_equal(top_df, [(i % 2, i, i // 2 + 1) for i in range(2 * top_n)])


def test_exact_percentiles_match_numpy(large):
    rng = Random(2)
    groups = {
        "spread": [rng.randrange(-5000, 10**7) for _ in range(997)],
        "equal": [7] * 500,
        "band edge": [1023, 1024],
        "far apart": [0, 2**50],
        "single": [3],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"low": 0.0, "middle": 0.5, "tail": 0.95, "high": 1.0}
    actual_df = compute_exact_percentiles(
        make_df(large, "key ms", rows), ["key"], "ms", percentiles
    )
    quantiles = list(percentiles.values())
    assert_rows_equal(
        actual_df,
        [(key, *np.quantile(values, quantiles)) for key, values in groups.items()],
    )


def test_as_of_join_matches_latest_change_at_or_before_timestamp(large):
    rng = Random(3)
    times = [time_at_minute(step * 500) for step in range(30)]
    changes = [
        (key, time, rng.choice([None, 1, 2])) for key in "ab" for time in times[3::4]
    ]
    facts = [
        (rng.choice(["a", "a", "b", "c", None]), rng.choice(times)) for _ in range(300)
    ]

    def get_change_as_of(key, time):
        prior_changes = [
            change[1:] for change in changes if change[0] == key and change[1] <= time
        ]
        return max(prior_changes, default=(None, None))

    changes_df = make_df(large, "key changed size", changes * 2)
    actual_df = as_of_join(
        make_df(large, "key time", facts), changes_df, ["key"], "time", "changed"
    )
    assert_rows_equal(actual_df, [(*fact, *get_change_as_of(*fact)) for fact in facts])


def test_merge_sessions_merges_when_gap_equals_threshold(spark):
    intervals = [(0, 90), (5, 6), (100, 101), (111.001, 112), (111.001, 111.5)]
    rows = [
        ("w", time_at_minute(start), time_at_minute(end), 1) for start, end in intervals
    ]
    intervals_df = make_df(spark, "key session_start session_end runs", rows)
    assert_rows_equal(
        merge_sessions(intervals_df, ["key"], timedelta(minutes=10)),
        [
            ("w", time_at_minute(0), time_at_minute(101), 3),
            ("w", time_at_minute(111.001), time_at_minute(112), 2),
        ],
    )


def test_daily_peak_concurrency_counts_overnight_intervals_with_exclusive_end(spark):
    intervals = [(0, 200), (10, 20), (20, 30), (70, 70.5), (70.2, 80), (70.5, 80)]
    df = make_df(
        spark,
        "key began ended",
        [("w", time_at_minute(a), time_at_minute(b)) for a, b in intervals],
    )
    assert_rows_equal(
        compute_daily_peak_concurrency(df, ["key"], "began", "ended"),
        [
            ("w", parse_date("2025-02-03"), 3, 2, time_at_minute(10)),
            ("w", parse_date("2025-02-04"), 3, 3, time_at_minute(70.2)),
        ],
    )


@pytest.mark.parametrize("session", ["spark", "large"])
def test_daily_peak_concurrency_carries_over_between_dense_and_sparse_hours(
    request, session
):
    randrange = Random(5).randrange
    sparse = [
        (key, randrange(-300, 300), randrange(1, 150))
        for key in ("w", None)
        for _ in range(20)
    ]
    dense = [("w", randrange(240) / 4, randrange(1, 40) / 4) for _ in range(300)]
    duplicates = [("w", 0, 60), (None, 60, 1)] * 30
    intervals = [
        (key, time_at_minute(a), time_at_minute(a + duration))
        for key, a, duration in sparse + dense + duplicates
    ]
    concurrency_by_day = defaultdict(list)
    for key, start, _ in intervals:
        concurrency = sum(
            other_key == key and other_start <= start < other_end
            for other_key, other_start, other_end in intervals
        )
        concurrency_by_day[key, start.date()].append((-concurrency, start))
    expected = [
        (*group, len(samples), -min(samples)[0], min(samples)[1])
        for group, samples in concurrency_by_day.items()
    ]
    df = make_df(request.getfixturevalue(session), "key began ended", intervals)
    assert_rows_equal(
        compute_daily_peak_concurrency(df, ["key"], "began", "ended"), expected
    )


def test_split_by_hot_keys_isolates_only_frequent_keys_including_null(facts):
    hot_df, cold_df = split_by_hot_keys(facts, ["key"])
    assert_rows_equal(hot_df, facts.filter("key = 0 OR key IS NULL"))
    assert_rows_equal(cold_df, facts.filter("key > 0"))
    assert [df.count() for df in split_by_hot_keys(cold_df, ["key"])] == [
        0,
        cold_df.count(),
    ]


def test_split_by_hour_explodes_far_future_interval_only_within_bounds(spark):
    start = parse_time("10:30")
    end = parse_time("9000-01-01")
    bounds = get_value_range(
        make_df(spark, "hour", [(parse_time("10:00"),), (parse_time("11:00"),)]), "hour"
    )
    hourly_df = split_by_hour(
        make_df(spark, "began ended", [(start, end)]), "began", "ended", bounds
    )
    hours = (end - start) / timedelta(hours=1)
    assert_rows_equal(
        hourly_df.select("hour_start", "hours_touched", col("fraction") * hours),
        [
            (parse_time("10:00"), hours + 0.5, 0.5),
            (parse_time("11:00"), hours + 0.5, 1.0),
        ],
    )


def test_fill_calendar_fills_leading_interior_and_trailing_gaps(spark):
    months = [parse_date(f"2025-0{month}-01") for month in range(1, 5)]
    rows = [("a", months[1], 5), ("b", months[0], 1), ("b", months[3], 2)]
    totals_df = make_df(spark, "key month usd", rows)
    filled_df = fill_calendar(
        totals_df, ["key"], "month", get_value_range(totals_df, "month"), "MONTH"
    )
    expected = zip("aaaabbbb", months * 2, [0, 5, 0, 0, 1, 0, 0, 2], strict=True)
    assert_rows_equal(filled_df, expected)


def test_connected_components_on_long_shuffled_chain_and_star(spark):
    chain = Random(4).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1050, n) for n in range(1000, 1100)),
        (5000, 5000),
    ]
    expected = [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 1100)]
    assert_rows_equal(
        connected_components(make_df(spark, "a b", edges * 2), "a", "b"), expected
    )


def test_extract_warehouse_ids_handles_nested_display_names():
    names = ["Main (id:w1)", "Spare (id:w1) (id:w2)", "no id"]
    assert extract_warehouse_ids(names) == {"w1", "w2", "w1) (id:w2"}
