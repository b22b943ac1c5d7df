"""The fixed current date for tests and the query arguments assumed by the cross-check SQL."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame

from costloom import ALL_DATES, DateRange
from costloom.catalog import QUERIES

TODAY = date(2025, 2, 16)

DRILLDOWN = {
    "dates": DateRange.trailing(TODAY),
    "workspace_ids": ["7300415829106644"],
    "warehouse_names": ["Shared Portal (id:5d0c7a41e9b3f268)"],
    "tenant_keys": ["quorvane"],
}

_DISCOUNT_ARGUMENTS = {"discount": 0.15}
_QUERY_ARGUMENTS = {
    "catalog_publish": {"dates": ALL_DATES},
    "monthly_tenant_chargeback": _DISCOUNT_ARGUMENTS,
    "serverless_vs_classic": {"node_hour_rate": Decimal("0.50")},
    "statement_detail": _DISCOUNT_ARGUMENTS,
    "statement_drilldown": DRILLDOWN,
    "tenant_bill_adjustments": _DISCOUNT_ARGUMENTS,
    "top_tenant_statements": _DISCOUNT_ARGUMENTS,
}


def get_query_with_sql_params(name: str) -> Callable[..., DataFrame]:
    return partial(QUERIES[name], **_QUERY_ARGUMENTS.get(name, {}))
