"""Row filters written as simple comparisons to allow predicate pushdown."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from costloom.params import DateRange, Selection


def in_date_range(date_col: str, dates: DateRange) -> Column:
    """Check whether a date column is within the inclusive range."""
    condition = lit(True)
    if dates.first:
        condition &= col(date_col) >= dates.first
    if dates.last:
        condition &= col(date_col) <= dates.last
    return condition


def on_days(time_col: str, days: Collection[date]) -> Column:
    """Check whether a timestamp column falls on one of ``days``. The range check is pushed down."""
    day = col(time_col).cast("date")
    return day.between(min(days), max(days)) & day.isin(*days) if days else lit(False)


def parse_selection(values: Selection) -> list[str] | None:
    """Return the values of a multi-select filter, or None if it contains "all"."""
    values = [values] if isinstance(values, str) else list(values)
    return None if "all" in values else values


def matches_selection(column: str, values: Selection) -> Column:
    """Build a multi-select filter. Selecting "all" matches every row, including nulls."""
    selected = parse_selection(values)
    return lit(True) if selected is None else col(column).isin(selected)


def is_warehouse_usage() -> Column:
    """Check whether a usage row comes from a SQL warehouse."""
    return expr("billing_origin_product = 'SQL' AND warehouse_id IS NOT NULL")


def is_finished() -> Column:
    """Check whether a statement ran to completion."""
    return expr("execution_status = 'FINISHED'")
