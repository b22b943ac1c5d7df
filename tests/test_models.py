"""Tests for model accuracy on held-out data and for leakage of that data into training."""

from __future__ import annotations

import math
from datetime import timedelta
from random import Random
from statistics import mean

import pytest

from costloom import models
from tests.support.compare import assert_rows_equal, run_reference_sql, collect_rows
from tests.support.tables import parse_time, parse_date, price, statement, usage

EARLY = "2025-01-31 23:59"
LATE = "2025-02-01 00:00"


def make_weekly_usage(holdout_factor=1):
    """Generate 12 weeks of slowly growing usage with weekend dips, noise and one spike."""
    rng, rows = Random(6), []
    for day in range(84):
        end = parse_time("2024-11-25 12:00") + timedelta(days=day)
        base_usage = (
            (100 + day / 2)
            * (0.4 if end.weekday() >= 5 else 1)
            * rng.uniform(0.95, 1.05)
        )
        factor = 8 if day == 65 else holdout_factor if day >= 70 else 1
        rows.append(usage(f"{base_usage * factor:.6f}", end))
    return rows


def test_forecast_captures_weekly_seasonality_trend_and_price_changes(spark, source_of):
    prices = [price(1, end="2025-02-10"), price(2, "2025-02-10")]
    source = source_of(billing_usage=make_weekly_usage(), list_prices=prices)
    rows = models.spend_forecast_model(spark, source).filter("phase = 'TEST'").collect()
    assert (
        mean(abs(row.forecast_usd / float(row.actual_usd) - 1) for row in rows) < 0.06
    )
    assert mean(row.lower_usd <= row.actual_usd <= row.upper_usd for row in rows) >= 0.7
    assert all(row.upper_usd < 1.3 * row.lower_usd for row in rows)


def test_holdout_data_affects_only_future_forecast(spark, source_of):
    baseline, scaled = (
        models.spend_forecast_model(
            spark, source_of(billing_usage=make_weekly_usage(factor))
        )
        .sort("forecast_date")
        .select("forecast_usd", "lower_usd", "upper_usd")
        .collect()
        for factor in (1, 3)
    )
    assert baseline[:14] == scaled[:14]
    assert all(
        low[0] < high[0] for low, high in zip(baseline[14:], scaled[14:], strict=True)
    )


def test_oldest_usage_affects_forecast(spark, source_of):
    def get_forecast_total(oldest_quantity):
        history = [usage(oldest_quantity, "2024-10-01 12:00"), *make_weekly_usage()]
        forecast_df = models.spend_forecast_model(
            spark, source_of(billing_usage=history)
        )
        return sum(
            row.forecast_usd for row in forecast_df.filter("phase = 'FUTURE'").collect()
        )

    assert get_forecast_total(10) != pytest.approx(get_forecast_total(100))


def test_prediction_interval_coverage_is_about_90_percent_on_sample(spark, sample):
    rows = models.spend_forecast_model(spark, sample).filter("phase = 'TEST'").collect()
    assert (
        0.87
        <= mean(row.lower_usd <= row.actual_usd <= row.upper_usd for row in rows)
        <= 0.96
    )


def test_forecast_beats_mean_baseline_on_sample(spark, sample):
    baseline_sql = """
        SELECT billing_origin_product, sum(usd)::DOUBLE / 28 FROM charged
        WHERE DATE '2025-02-03' - usage_date BETWEEN 1 AND 28 GROUP BY ALL
    """
    baseline = dict(run_reference_sql(sample, baseline_sql))
    rows = models.spend_forecast_model(spark, sample).filter("phase = 'TEST'").collect()
    error = sum(abs(row.forecast_usd - float(row.actual_usd)) for row in rows)
    assert error < sum(abs(baseline[row[0]] - float(row.actual_usd)) for row in rows)


def test_every_product_has_finite_ordered_forecast_bounds_and_exact_actuals(
    spark, awkward
):
    forecast_df = models.spend_forecast_model(spark, awkward)
    expected_sql = """
        SELECT product, day, if(ahead > 0, 'FUTURE', 'TEST'),
            if(ahead > 0, NULL, ifnull(sum(usd), 0))
        FROM (
            SELECT DISTINCT billing_origin_product AS product, ahead,
                (max(usage_date) OVER ()) + ahead::INTEGER AS day
            FROM billing_usage, generate_series(-13, 14) AS steps(ahead)
        )
        LEFT JOIN charged ON billing_origin_product = product AND usage_date = day
        GROUP BY product, day, ahead
    """
    assert_rows_equal(
        forecast_df.select(forecast_df.columns[:4]),
        run_reference_sql(awkward, expected_sql),
    )
    for *_, predicted, lower, upper in collect_rows(forecast_df):
        assert -math.inf < lower <= predicted <= upper < math.inf


def test_single_day_of_usage_is_carried_forward(spark, source_of):
    source = source_of(billing_usage=[usage(5)])
    forecast_df = models.spend_forecast_model(spark, source, horizon_days=2)
    assert_rows_equal(
        forecast_df.select("forecast_date", "actual_usd", "forecast_usd"),
        [
            (parse_date("2025-02-02"), 0, 0.0),
            (parse_date("2025-02-03"), 5, 0.0),
            (parse_date("2025-02-04"), None, 5.0),
            (parse_date("2025-02-05"), None, 5.0),
        ],
    )


def test_tenant_prediction_uses_most_consistent_feature(spark, source_of):
    def make_statement(
        statement_id, start, tenant, principal, dashboard=None, **columns
    ):
        features = {
            "executed_by": principal,
            "query_source": {"dashboard_id": dashboard},
        }
        return statement(statement_id, 1, start, tenant=tenant, **features, **columns)

    history = [
        *(make_statement(f"a{n}", EARLY, "acme", "robot", "sales") for n in range(6)),
        *(make_statement(f"b{n}", EARLY, "", "robot", "stock") for n in range(3)),
        make_statement("c", EARLY, "gamma", "ann"),
        make_statement("by dashboard", LATE, "never learnt", "robot", "stock"),
        make_statement("by principal in capitals", EARLY, None, "ANN", "unseen"),
        make_statement("no clue", LATE, None, None, warehouse=None, workspace_id="ws9"),
    ]
    predictions_df = models.untagged_tenant_guess(
        spark, source_of(query_history=history)
    )
    assert_rows_equal(
        predictions_df.drop("confidence"),
        [
            ("by dashboard", "never learnt", ""),
            ("by principal in capitals", None, "gamma"),
            ("no clue", None, "acme"),
        ],
    )


def accuracy_by_principal(source):
    baseline_sql = """
        SELECT avg(ifnull(tag = usual, false)::INTEGER) FROM executed
        LEFT JOIN (
            SELECT executed_by, mode(tag ORDER BY tag) AS usual FROM executed
            WHERE query_date < '2025-02-01' GROUP BY ALL
        ) USING (executed_by)
        WHERE query_date >= '2025-02-01' AND tag IS NOT NULL
    """
    return run_reference_sql(source, baseline_sql)[0][0]


def test_tenant_prediction_beats_principal_baseline_and_is_calibrated(spark, sample):
    predictions = (
        models.untagged_tenant_guess(spark, sample)
        .dropna(subset="actual_tenant")
        .collect()
    )
    accuracy = mean(row.actual_tenant == row.predicted_tenant for row in predictions)
    assert accuracy > accuracy_by_principal(sample) + 0.03
    assert mean(row.confidence for row in predictions) == pytest.approx(
        accuracy, abs=0.05
    )


def test_tenant_prediction_is_robust_to_label_noise_and_uninformative_features(
    spark, source_of
):
    rng, history = Random(8), []
    for i in range(6000):
        user = rng.randrange(50)
        row = statement(
            f"s{i}",
            start=rng.choice([EARLY, EARLY, LATE]),
            tenant=rng.choice([f"tenant{user}"] * 3 + ["stray"]),
            executed_by=f"user{user}",
            query_source={"dashboard_id": f"d{rng.randrange(3000)}"},
        )
        history.append(row)
    source = source_of(query_history=history)
    predictions = models.untagged_tenant_guess(spark, source).collect()
    accuracy = mean(
        prediction.actual_tenant == prediction.predicted_tenant
        for prediction in predictions
    )
    assert accuracy >= accuracy_by_principal(source)


def test_every_non_training_statement_is_assigned_a_known_tenant(spark, awkward):
    predictions_df = models.untagged_tenant_guess(spark, awkward)
    train_filter = "(tag IS NOT NULL AND query_date < '2025-02-01')"
    expected = run_reference_sql(
        awkward, f"SELECT statement_id, tag FROM executed WHERE NOT {train_filter}"
    )
    known_tenants = {
        tag
        for (tag,) in run_reference_sql(
            awkward, f"SELECT tag FROM executed WHERE {train_filter}"
        )
    }
    assert_rows_equal(predictions_df.select("statement_id", "actual_tenant"), expected)
    assert all(
        tenant in known_tenants and 0 < confidence < 1
        for *_, tenant, confidence in collect_rows(predictions_df)
    )


def mean_absolute_log_error(pairs):
    return mean(
        abs(math.log1p(estimate) - math.log1p(actual)) for estimate, actual in pairs
    )


def test_task_time_estimate_beats_execution_time_baseline(spark, sample):
    rows = collect_rows(models.task_time_estimate(spark, sample).dropna())
    error = mean_absolute_log_error(
        (estimate, actual) for _, _, actual, estimate in rows
    )
    assert error < 0.4 * mean_absolute_log_error(
        (execution_ms, actual) for _, execution_ms, actual, _ in rows
    )


def test_task_time_estimate_uses_warehouse_and_cache_without_target_leakage(
    spark, source_of
):
    def make_statement(statement_id, task_ms, start, execution_ms=1000, **columns):
        return statement(
            statement_id, task_ms, start, execution_duration_ms=execution_ms, **columns
        )

    history = [
        *(make_statement(f"s{ms}", 2 * ms, EARLY, ms) for ms in range(200, 4000, 20)),
        *(
            make_statement(f"l{ms}", 16 * ms, EARLY, ms, warehouse="large")
            for ms in range(200, 4000, 20)
        ),
        *(
            make_statement(f"c{ms}", 0, EARLY, ms, from_result_cache=True)
            for ms in range(200, 4000, 20)
        ),
        make_statement("small", 10**9, LATE),
        make_statement("large", None, EARLY, warehouse="large"),
        make_statement("cached", None, LATE, warehouse="large", from_result_cache=True),
        make_statement("negative task time", -1, LATE),
        make_statement("no execution time", None, LATE, None),
    ]
    estimates_df = models.task_time_estimate(spark, source_of(query_history=history))
    assert dict(
        collect_rows(estimates_df.select("statement_id", "estimated_task_ms"))
    ) == {
        "small": pytest.approx(2000, rel=0.1),
        "large": pytest.approx(16000, rel=0.1),
        "cached": pytest.approx(0, abs=0.5),
    }


def test_task_time_estimate_is_finite_and_non_negative_for_edge_case_metrics(
    spark, awkward
):
    estimates = [
        row[-1] for row in collect_rows(models.task_time_estimate(spark, awkward))
    ]
    assert estimates and all(0 <= estimate < math.inf for estimate in estimates)


def test_models_fall_back_without_training_data(spark, source_of):
    history = [statement("a", 5, LATE, tenant="x", execution_duration_ms=77)]
    source = source_of(query_history=history)
    assert collect_rows(models.task_time_estimate(spark, source)) == [
        ("a", 77, 5, 77.0)
    ]
    assert collect_rows(models.untagged_tenant_guess(spark, source)) == [
        ("a", "x", None, None)
    ]
    assert collect_rows(models.spend_forecast_model(spark, source)) == []


@pytest.mark.parametrize(
    "model", [models.task_time_estimate, models.untagged_tenant_guess]
)
def test_predictions_do_not_depend_on_input_partitioning(
    request, spark, awkward, model
):
    expected = sorted(collect_rows(model(spark, awkward)))
    large = request.getfixturevalue("large")
    repartitioned_df = large.read.parquet(
        f"{awkward}/query_history.parquet"
    ).repartition(7, "start_time")
    assert (
        sorted(collect_rows(model(large, {"query_history": repartitioned_df})))
        == expected
    )


def test_missing_task_time_is_imputed_for_cost_weighting(spark, source_of):
    history = [
        statement(f"t{n}", 4000, EARLY, execution_duration_ms=1000) for n in range(200)
    ]
    history += [
        statement("recorded", 1000, execution_duration_ms=1000),
        statement("missing", None, execution_duration_ms=1000),
        statement("untimed", None),
    ]
    source = source_of(billing_usage=[usage(10)], query_history=history)
    costs = (
        models.cost_per_query_estimated_weights(spark, source)
        .sort("statement_id")
        .collect()
    )
    assert [row.is_estimated for row in costs] == [True, False, False]
    assert [row.cost_usd for row in costs] == [5, 5, 0]
    assert [row.reweighted_usd for row in costs] == pytest.approx([8, 2, 0], abs=0.05)
    assert costs[2].estimated_task_ms is None


def test_reweighting_preserves_total_cost_per_warehouse_hour(spark, sample):
    costs_df = models.cost_per_query_estimated_weights(spark, sample)
    expected = run_reference_sql(sample, "SELECT statement_id, usd FROM costed")
    assert_rows_equal(costs_df.select("statement_id", "cost_usd"), expected)
    by_hour = costs_df.groupBy("warehouse_id", "query_start_hour")
    totals = collect_rows(
        by_hour.sum("compute_ms", "weight_ms", "cost_usd", "reweighted_usd")
    )
    assert all(
        old_usd == pytest.approx(new_usd)
        for *_, ms, weight, old_usd, new_usd in totals
        if ms and weight
    )
