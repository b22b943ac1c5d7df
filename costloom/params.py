"""Parameter types shared by the reports."""

from __future__ import annotations

from calendar import monthrange
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Literal, get_args

Grain = Literal["Day", "Week", "Month", "Quarter", "Year"]
GRAINS: tuple[Grain, ...] = get_args(Grain)

TimeLevel = Literal["HOUR", "DAY"]
TopN = int | Literal["all"]
RankDimension = Literal[
    "Executed By", "Tenant", "Source Type", "Object Id", "Statement Id"
]
GroupKey = Literal[
    "Warehouse Name",
    "User",
    "Tenant",
    "Source Type",
    "Object Id",
    "Client",
    "Workspace Id",
]

# The values selected in a multi-select filter. Including "all" disables the filter.
Selection = Sequence[str]
ALL: Selection = ("all",)


def today() -> date:
    """Return the current date in UTC, the time zone used for metering."""
    return datetime.now(UTC).date()


def resolve_report_date(report_date: date | None) -> date:
    """Return the report's as-of date, defaulting to today. Pass a date for reproducible results."""
    return report_date or today()


def resolve_billing_date(day: date | None) -> date:
    """Return ``day``, defaulting to the last day of the previous month."""
    return day or today().replace(day=1) - timedelta(days=1)


def top_count(top_n: TopN) -> int | None:
    """Return the row limit for a top-N setting, or None for "all" (case-insensitive)."""
    if str(top_n).lower() == "all":
        return None
    if int(top_n) < 0:
        raise ValueError(f"cannot keep the top {top_n} rows")
    return int(top_n)


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. ``None`` leaves that end unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if self.first and self.last and self.first > self.last:
            raise ValueError(
                f"date range starts on {self.first}, after its end {self.last}"
            )

    @classmethod
    def trailing(cls, report_date: date | None = None, days: int = 30) -> DateRange:
        """Return a range covering the report date (default: today) and the prior ``days`` days."""
        last = resolve_report_date(report_date)
        return cls(last - timedelta(days=days), last)

    @classmethod
    def month_of(cls, day: date) -> DateRange:
        """Return the calendar month containing ``day``."""
        return cls(
            day.replace(day=1), day.replace(day=monthrange(day.year, day.month)[1])
        )

    @classmethod
    def parse(cls, text: str) -> DateRange:
        """Parse a ``FIRST..LAST`` range of ISO dates. Either bound may be omitted."""
        first, last = text.split("..")
        return cls(*(date.fromisoformat(day) if day else None for day in (first, last)))

    def __str__(self) -> str:
        return f"{self.first or ''}..{self.last or ''}"

    def __contains__(self, day: date) -> bool:
        return (self.first or date.min) <= day <= (self.last or date.max)


ALL_DATES = DateRange()
