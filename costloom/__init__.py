"""Cost attribution and chargeback for multi-tenant data platforms, on Apache Spark."""

from costloom.params import ALL, ALL_DATES, DateRange
from costloom.session import build_session
from costloom.sources.readers import tables_in
from costloom.sources.versioned import VersionedTable

__all__ = [
    "ALL",
    "ALL_DATES",
    "DateRange",
    "VersionedTable",
    "build_session",
    "tables_in",
]
