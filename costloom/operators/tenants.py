"""Resolve principals to tenants using the manually maintained mapping table.

The mapping may contain duplicates and overlapping periods. When several rows match a principal, the
latest start date takes precedence, with ties broken by the smallest ``tenant_id``. Principal names
are matched exactly.
"""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnotnull, trunc, when

from costloom.operators.joins import lookup_join
from costloom.operators.periods import split_by_month, flatten_periods, join_timeline
from costloom.operators.series import get_value_range
from costloom.params import resolve_report_date
from costloom.sources.shared_folder import materialize_if_large, materialize

# Maximum mapping rows per principal to scan directly, without splitting the history by month.
SHORT_HISTORY_THRESHOLD = 16


def is_active(report_date: date | None) -> Column:
    """Return whether a mapping row is unexpired on the report date, even if it starts later."""
    return col("effective_to").isNull() | (
        col("effective_to") > resolve_report_date(report_date)
    )


def get_known_tenants(mapping: DataFrame) -> DataFrame:
    """Return every distinct ``tenant_id`` in the mapping, regardless of effective dates."""
    return mapping.select("tenant_id").distinct()


def count_active_mappings(mapping: DataFrame, report_date: date | None) -> DataFrame:
    """Return every ``principal`` in the mapping with its count of ``active_rows``."""
    by_principal = mapping.groupBy(col("principal_name").alias("principal"))
    return by_principal.agg(count_if(is_active(report_date)).alias("active_rows"))


def get_current_tenants(mapping: DataFrame, report_date: date | None) -> DataFrame:
    """Return one ``mapped_tenant_id`` for each ``principal`` with an active mapping row."""
    return (
        _build_mapping_periods(mapping.filter(is_active(report_date)))
        .groupBy("principal")
        .agg(_highest_priority_tenant())
    )


def with_current_tenant(
    df: DataFrame,
    mapping: DataFrame,
    report_date: date | None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the ``mapped_tenant_id`` of each row's principal on the report date."""
    tenants = get_current_tenants(mapping, report_date)
    return lookup_join(
        df,
        tenants,
        ["principal"],
        sample_from=sample_from,
        **_get_skew_join_options(df),
    )


def with_tenant_as_of(df: DataFrame, mapping: DataFrame, date_col: str) -> DataFrame:
    """Add the ``mapped_tenant_id`` of each row's principal as of that row's ``date_col``.

    If any principal has a long history, the month is added to the join key. Each row is then
    compared with at most 31 periods, regardless of how many mapping rows its principal has.
    """
    periods = _build_mapping_periods(mapping)
    if (
        periods.groupBy("principal")
        .count()
        .filter(col("count") > SHORT_HISTORY_THRESHOLD)
        .isEmpty()
    ):
        timeline = materialize_if_large(_build_tenant_timeline(periods, ["principal"]))
        return join_timeline(
            df, timeline, ["principal"], date_col, **_get_skew_join_options(df)
        )

    keys = ["principal", "_month"]
    # Materialize to get an accurate size: unlike other lookups, this can be larger than the mapping.
    timeline = materialize(
        _build_tenant_timeline(
            split_by_month(periods, get_value_range(df, date_col)), keys
        )
    )
    with_month = df.withColumn("_month", trunc(date_col, "Month"))
    return join_timeline(
        with_month, timeline, keys, date_col, **_get_skew_join_options(df)
    ).drop("_month")


def with_all_active_tenants(
    df: DataFrame, mapping: DataFrame, report_date: date | None
) -> DataFrame:
    """Join each row to all active mappings of its principal, so ambiguous matches fan out."""
    active_mappings = mapping.filter(is_active(report_date)).selectExpr(
        "principal_name AS principal",
        "tenant_id AS mapped_tenant_id",
        "tenant_name AS mapped_tenant_name",
    )
    return lookup_join(df, active_mappings, ["principal"], **_get_skew_join_options(df))


def resolve_principals(
    df: DataFrame, mapping: DataFrame, report_date: date | None, *measures: Column
) -> DataFrame:
    """Aggregate ``row_count`` and ``measures`` by principal and ``resolution_method``.

    Rows are aggregated before joining the mapping, so the join sees at most two per principal.
    """
    counts = df.groupBy("principal", isnotnull("tag_tenant").alias("is_tagged")).agg(
        count("*").alias("row_count"), *measures
    )
    method = (
        when(col("is_tagged"), "TAG")
        .when(col("active_rows") > 0, "MAPPING")
        .when(isnotnull("principal"), "FALLBACK_IDENTITY")
        .otherwise("UNATTRIBUTABLE")
    )
    joined = counts.join(
        count_active_mappings(mapping, report_date), "principal", "left"
    )
    return joined.withColumn("resolution_method", method)


def _get_skew_join_options(df: DataFrame) -> dict[str, Any]:
    """Return join options that salt record-level data by ID, preserving predicate pushdown.

    About a third of all usage has a null principal, so those rows bypass the shuffle.
    """
    id_cols = [
        name for name in ("usage_record_id", "statement_id") if name in df.columns
    ]
    return {"spread_by": id_cols, "often_null": id_cols == ["usage_record_id"]}


def _build_mapping_periods(mapping: DataFrame) -> DataFrame:
    """Convert the mapping to periods with a ``claim`` struct that sorts highest priority first."""
    return mapping.selectExpr(
        "principal_name AS principal",
        "effective_from AS valid_from",
        "effective_to AS valid_to",
        "struct(-unix_date(effective_from) AS age, tenant_id) AS claim",
    )


def _highest_priority_tenant() -> Column:
    return expr("min(claim).tenant_id AS mapped_tenant_id")


def _build_tenant_timeline(periods: DataFrame, keys: list[str]) -> DataFrame:
    deduplicated = periods.groupBy(*keys, "valid_from", "valid_to").agg(
        F.min("claim").alias("claim")
    )
    return flatten_periods(deduplicated, keys, _highest_priority_tenant())
