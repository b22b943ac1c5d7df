"""Creating and changing the stored principal-to-tenant mapping, ``tenant_key_mapping``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lead,
    least,
    lit,
    unix_date,
    when,
)

from costloom.functions.attribution import PRINCIPAL_TYPES
from costloom.operators.changes import latest
from costloom.operators.joins import lookup_join
from costloom.operators.summaries import percent_of_total
from costloom.operators.tenants import resolve_principals
from costloom.params import DateRange
from costloom.plans.tenants.mapping import RESOLVER_VIEW, publish_resolver_view
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source, read_table
from costloom.sources.shared_folder import materialize_if_large, materialize, new_folder
from costloom.sources.versioned import VersionedTable, open_table

MAPPING = "tenant_key_mapping"
REQUIRED_COLUMNS = ("principal_name", "principal_type", "tenant_id", "effective_from")

_PERIOD_START_KEY = ["principal_name", "effective_from"]


def tenant_mapping_load(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Load manually maintained mapping rows, enforcing at most one tenant per principal per day.

    Returns each distinct row with its count (``copies``) and ``status``: LOADED, MISSING_VALUE,
    BAD_TYPE, BAD_PERIOD or OVERLAP. All incoming rows in an overlap are rejected, since the correct
    one cannot be determined. The latest run's rejected rows are stored in ``mapping_refused``.

    After the load, the table contains only valid rows, even if ``tenant_setup_run`` stored invalid
    ones. Existing rows absent from the input are validated separately against the same rules. They
    are retained if valid and otherwise moved to ``mapping_withdrawn``.
    """
    target = target or new_folder(spark)
    mapping = open_table(spark, target, MAPPING)
    incoming = read_table(spark, source, MAPPING, verify=True)
    retained = incoming.limit(0)
    if mapping.exists:
        existing = materialize(
            _with_status(mapping.read().subtract(incoming), retained)
        )
        _insert_new(
            open_table(spark, target, "mapping_withdrawn"),
            existing.filter(~_is_loaded()),
        )
        retained = existing.filter(_is_loaded()).select(incoming.columns)

    deduped = materialize_if_large(
        incoming.groupBy(*incoming.columns).agg(count("*").alias("copies"))
    )
    report = materialize(_with_status(deduped, retained))
    open_table(spark, target, "mapping_refused").replace(report.filter(~_is_loaded()))
    mapping.replace(
        report.filter(_is_loaded()).select(incoming.columns).union(retained)
    )
    return report


def tenant_mapping_apply_changes(
    spark: SparkSession, source: Source, *, target: str | None = None
) -> DataFrame:
    """Reassign principals to tenants by applying ``mapping_changes`` as one SCD Type 2 update.

    The mapping table is initialized from the source if it does not exist. A request supersedes all
    mappings for its principal from its effective date onward. For the same principal and date, the
    latest request is used. Invalid requests are written to ``mapping_changes_refused``. Returns the
    updated mapping with each row's ``action``: KEPT, CLOSED or INSERTED.
    """
    target = target or new_folder(spark)
    mapping = open_table(spark, target, MAPPING)
    if not mapping.exists:
        mapping.replace(read_table(spark, source, MAPPING).distinct())
    existing = mapping.read()

    requests = read_table(spark, source, "mapping_changes").withColumn(
        "status", _validation_error()
    )
    open_table(spark, target, "mapping_changes_refused").replace(
        requests.dropna(subset="status")
    )

    updated = materialize(
        apply_changes(existing, requests.filter("status IS NULL").drop("status"))
    )
    mapping.replace(updated.drop("action"))
    return updated


def apply_changes(mapping: DataFrame, requests: DataFrame) -> DataFrame:
    """Apply validated change requests and return the mapping with each row's ``action``."""
    next_start = lead("effective_from").over(_principal_day_window())
    inserted = latest(requests, _PERIOD_START_KEY, ["change_id"]).withColumns(
        {"effective_to": next_start, "action": lit("INSERTED")}
    )

    cutoff_dates = requests.groupBy("principal_name").agg(
        F.min("effective_from").alias("cut")
    )
    action = "if(cut IS NULL OR effective_to <= cut, 'KEPT', 'CLOSED')"
    retained = (
        lookup_join(mapping, cutoff_dates, ["principal_name"])
        .filter("cut IS NULL OR effective_from < cut")
        .withColumns(
            {"action": expr(action), "effective_to": least("effective_to", "cut")}
        )
    )
    columns = [*mapping.columns, "action"]
    return retained.select(columns).unionByName(inserted.select(columns))


def tenant_setup_run(
    spark: SparkSession,
    source: Source,
    *,
    target: str | None = None,
    report_date: date | None = None,
    view: str = RESOLVER_VIEW,
) -> DataFrame:
    """Set up tenant attribution: store the mapping, publish the resolver view and report coverage.

    Only required columns are enforced, so a draft mapping takes effect immediately; use
    ``tenant_mapping_load`` for full validation. The view covers all usage. Returns a breakdown of
    the last 30 days of usage and finished statements by resolution method: tag, mapping, fallback
    identity or unattributable.
    """
    target = target or new_folder(spark)
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    incoming = read_table(spark, source, MAPPING, verify=True)
    open_table(spark, target, "mapping_incomplete").replace(
        incoming.filter(_is_missing_required())
    )
    mapping = _insert_new(
        open_table(spark, target, MAPPING), incoming.filter(~_is_missing_required())
    )
    publish_resolver_view(
        MeteringTables(spark, source).usage, mapping, report_date, view
    )

    usage, statements = (
        resolve_principals(df, mapping, report_date).withColumn("source", lit(label))
        for label, df in (
            ("USAGE", tables.usage),
            ("QUERY", tables.finished_statements),
        )
    )
    return (
        usage.unionByName(statements)
        .groupBy("source", "resolution_method")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("principal").alias("principals"),
        )
        .withColumn("pct_rows", percent_of_total("row_count", "source"))
    )


def _with_status(df: DataFrame, existing: DataFrame) -> DataFrame:
    """Add a validation ``status`` to distinct rows, also checking overlaps with ``existing``."""
    error = _validation_error().when(
        expr("effective_to <= effective_from"), "BAD_PERIOD"
    )
    valid_periods = df.filter(error.isNull()).select(existing.columns).union(existing)
    overlaps = _find_overlapping_periods(valid_periods).withColumn(
        "clash", lit("OVERLAP")
    )
    status = coalesce(error, "clash", lit("LOADED")).alias("status")
    return lookup_join(df, overlaps, _PERIOD_START_KEY).select(*df.columns, status)


def _is_loaded() -> Column:
    return col("status") == "LOADED"


def _insert_new(table: VersionedTable, df: DataFrame) -> DataFrame:
    table.append(df.subtract(table.read()) if table.exists else df.distinct())
    return table.read()


def _is_missing_required() -> Column:
    return expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))


def _validation_error() -> Column:
    """Return the row-level error code for a mapping row or change request, or null if valid."""
    is_unknown_type = ~col("principal_type").isin(*PRINCIPAL_TYPES)
    return when(_is_missing_required(), "MISSING_VALUE").when(
        is_unknown_type, "BAD_TYPE"
    )


def _find_overlapping_periods(periods: DataFrame) -> DataFrame:
    """Return the principal and start date of each period that overlaps another for that principal.

    Ordered by start date, a period has an overlap if another starts on the same day, an earlier one
    is still open, or the next one starts before it ends. Checking these cases avoids a self-join.
    """
    end = coalesce(unix_date("effective_to"), lit(float("inf")))
    starts = periods.groupBy(_PERIOD_START_KEY).agg(
        count("*").alias("rows"), F.max(end).alias("end")
    )
    start = unix_date("effective_from")
    max_prior_end = F.max("end").over(
        _principal_day_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    next_start = lead(start).over(_principal_day_window())
    has_overlap = (
        (col("rows") > 1) | (max_prior_end > start) | (next_start < col("end"))
    )
    return (
        starts.withColumn("overlaps", has_overlap)
        .filter(col("overlaps"))
        .select(_PERIOD_START_KEY)
    )


def _principal_day_window() -> WindowSpec:
    """Return a per-principal window ordered by start date. Assumes one row per principal and day."""
    return Window.partitionBy("principal_name").orderBy("effective_from")
