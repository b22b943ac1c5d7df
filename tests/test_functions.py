from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from costloom.functions.bars import NO_BAR, data_bar
from costloom.functions.filters import matches_selection
from costloom.functions.money import cast_for_addition, cost_at, apply_discount, percent
from costloom.functions.times import floor_time, truncate_to_hour, truncate_to_period
from costloom.params import DateRange, top_count
from tests.support.tables import parse_time, parse_date


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression on one row of SQL-defined columns."""

    def _evaluate(expression, **columns):
        df = spark.range(1).withColumns(
            {name: expr(sql) for name, sql in columns.items()}
        )
        return df.select(expression).first()[0]

    return _evaluate


@pytest.mark.parametrize(
    ("part", "whole", "expected"),
    [
        ("1", "800", "0.13"),
        ("-1", "800", "-0.13"),
        ("1", "-800", "-0.13"),
        ("0.99999999999999", "800", "0.12"),
        ("2", "3", "66.67"),
        ("1000000", "0.00000000000001", "1E22"),
        ("1", "0", None),
    ],
)
def test_percent_rounds_half_away_from_zero_without_double_rounding(
    evaluate, part, whole, expected
):
    amounts = {"part": part, "whole": whole}
    columns = {
        name: f"CAST('{text}' AS DECIMAL(38,14))" for name, text in amounts.items()
    }
    actual = evaluate(percent(col("part"), col("whole")), **columns)
    assert actual == (expected and Decimal(expected))


def test_cost_at_does_not_round_minimum_cost_to_zero(evaluate):
    columns = {
        "usage_quantity": "CAST(0.000001 AS DECIMAL(18,6))",
        "price": "CAST(0.00000001 AS DECIMAL(18,8))",
    }
    assert evaluate(cost_at("price"), **columns) == Decimal("1E-14")


def test_subtraction_preserves_decimal_scale(evaluate):
    columns = {
        "a": "CAST(1.00000000000001 AS DECIMAL(38,14))",
        "b": "CAST(1 AS DECIMAL(38,14))",
    }
    assert evaluate(
        cast_for_addition("a") - cast_for_addition("b"), **columns
    ) == Decimal("1E-14")


def test_apply_discount_uses_double_precision(evaluate):
    assert evaluate(apply_discount("usd", 0.15), usd="1000000D") == 850_000.0


def test_apply_discount_rejects_percentage(spark):
    with pytest.raises(ValueError, match="fraction"):
        apply_discount("usd", 15)


@pytest.mark.parametrize(
    ("time", "hour"),
    [
        ("2025-02-03 10:59:59.999999", "2025-02-03 10:00"),
        ("2025-02-03 11:00:00", "2025-02-03 11:00"),
        ("1969-12-31 23:30:00", "1969-12-31 23:00"),
    ],
)
def test_truncate_to_hour(evaluate, time, hour):
    assert evaluate(
        truncate_to_hour("time"), time=f"TIMESTAMP_NTZ '{time}'"
    ) == parse_time(hour)


def test_floor_time_returns_null_for_null_timestamp(evaluate):
    step = timedelta(minutes=7)
    assert (
        evaluate(floor_time("time", step), time="CAST(NULL AS TIMESTAMP_NTZ)") is None
    )


def test_truncate_to_hour_ignores_session_time_zone_dst_gap(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    df = session.sql("SELECT TIMESTAMP_NTZ '2025-03-09 02:30:00' AS time")
    assert df.select(truncate_to_hour("time")).first()[0] == parse_time(
        "2025-03-09 02:00"
    )


@pytest.mark.parametrize(
    ("grain", "first_day"),
    [
        ("Day", "2025-05-04"),
        ("Week", "2025-04-28"),
        ("Month", "2025-05-01"),
        ("Quarter", "2025-04-01"),
        ("Year", "2025-01-01"),
        ("Fortnight", "2025-05-04"),
    ],
)
def test_truncate_to_period(evaluate, grain, first_day):
    assert evaluate(
        truncate_to_period("day", grain), day="DATE '2025-05-04'"
    ) == parse_date(first_day)


@pytest.mark.parametrize(
    ("values", "kept"),
    [(["all"], 3), (["ab", "all"], 3), (["ab"], 1), ("ab", 1), (["ALL"], 0), ([], 0)],
)
def test_matches_selection_includes_nulls_only_when_all_is_selected(
    spark, values, kept
):
    df = spark.sql("SELECT * FROM VALUES ('ab'), ('a'), (NULL) AS t(name)")
    assert df.filter(matches_selection("name", values)).count() == kept


@pytest.mark.parametrize(
    ("value", "width", "label"),
    [
        ("1234.5", "22.35", "1,234.50"),
        ("0.125", "10.0", "0.12"),
        ("-0.001", "10.0", "0.00"),
    ],
)
def test_data_bar(evaluate, value, width, label):
    bar = evaluate(
        data_bar("usd", "#123456"), usd=f"{value}D", min_usd="-1E3", max_usd="9E3"
    )
    assert f"width:{width}%;height:100%;background:#123456;" in bar
    assert bar.endswith(f">{label}</span></div>")


def test_data_bar_returns_no_bar_when_min_equals_max(evaluate):
    assert (
        evaluate(data_bar("usd", "#123456"), usd="2D", min_usd="2D", max_usd="2D")
        == NO_BAR
    )


def test_date_ranges():
    assert DateRange.trailing(date(2025, 2, 16)) == DateRange.parse(
        "2025-01-17..2025-02-16"
    )
    assert date.min in DateRange.parse("..2025-01-01")
    assert date(2025, 1, 2) not in DateRange.parse("..2025-01-01")
    with pytest.raises(ValueError, match="after its end"):
        DateRange.parse("2025-01-02..2025-01-01")


def test_top_count():
    assert list(map(top_count, [0, 25, "25", "all", "ALL"])) == [0, 25, 25, None, None]
    with pytest.raises(ValueError, match="top -1"):
        top_count(-1)
