"""Cost attribution using the principal-to-tenant mapping, and reports for maintaining it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from costloom.functions.attribution import (
    PRINCIPAL_TYPES,
    UNATTRIBUTABLE,
    infer_principal_type,
    resolve_owner,
    owner_resolution_method,
    normalize_tag,
    principal_unless_tagged,
)
from costloom.functions.money import sum_where, round_two_places
from costloom.functions.times import month_of
from costloom.operators.allocation import (
    compute_hourly_cost,
    aggregate_hourly_groups,
    with_hour_totals,
    with_shares,
)
from costloom.operators.joins import lookup_join
from costloom.operators.pricing import with_cost
from costloom.operators.summaries import percent_of_total
from costloom.operators.tenants import (
    count_active_mappings,
    get_current_tenants,
    is_active,
    get_known_tenants,
    resolve_principals,
    with_current_tenant,
    with_tenant_as_of,
    with_all_active_tenants,
)
from costloom.params import ALL_DATES, DateRange
from costloom.sources.metering import MeteringTables
from costloom.sources.readers import Source
from costloom.sources.shared_folder import materialize_if_large

RESOLVER_VIEW = "usage_tenants"


def active_tenant_mapping(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Return the mapping rows that have not expired by the report date, to check coverage."""
    active_mapping = MeteringTables(spark, source).mapping.filter(
        is_active(report_date)
    )
    return active_mapping.select(
        "principal_name", "tenant_id", "effective_from", "effective_to"
    )


def usage_tenant_resolver(
    spark: SparkSession,
    source: Source,
    *,
    report_date: date | None = None,
    view: str = RESOLVER_VIEW,
) -> DataFrame:
    """Register a temporary view with the owner of each usage row, for SQL chargeback queries.

    The owner is the tag, falling back to the principal's mapped tenant and then the principal.
    Usage rows are duplicated when their principal has multiple active mapping rows;
    ``usage_tenant_as_of`` never duplicates them.
    """
    tables = MeteringTables(spark, source)
    return publish_resolver_view(tables.usage, tables.mapping, report_date, view)


def publish_resolver_view(
    usage: DataFrame, mapping: DataFrame, report_date: date, view: str
) -> DataFrame:
    """Create or replace the :func:`usage_tenant_resolver` view using the given mapping."""
    display_name = coalesce(
        "tag_tenant", "mapped_tenant_name", "principal", lit(UNATTRIBUTABLE)
    )
    resolved_usage = with_all_active_tenants(usage, mapping, report_date).select(
        "usage_record_id",
        "workspace_id",
        "usage_date",
        "billing_origin_product",
        "sku_name",
        "usage_quantity",
        "usage_unit",
        col("principal").alias("run_as_principal"),
        "tag_tenant",
        "mapped_tenant_id",
        "mapped_tenant_name",
        resolve_owner().alias("tenant_key"),
        display_name.alias("tenant_display_name"),
        owner_resolution_method().alias("resolution_method"),
    )
    resolved_usage.createOrReplaceTempView(view)
    return usage.sparkSession.table(view)


def usage_tenant_as_of(
    spark: SparkSession, source: Source, *, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Resolve owners using the mapping as of the usage date, returning one row per usage record.

    If a principal moves to another tenant, its earlier usage stays attributed to the old tenant.
    """
    tables = MeteringTables(spark, source, dates)
    return with_tenant_as_of(tables.usage, tables.mapping, "usage_date").select(
        "usage_record_id",
        "usage_date",
        "usage_quantity",
        "mapped_tenant_id",
        resolve_owner().alias("tenant_key"),
        owner_resolution_method().alias("resolution_method"),
    )


def resolver_hygiene_summary(
    spark: SparkSession, source: Source, *, report_date: date | None = None
) -> DataFrame:
    """Summarize the resolver view's last 30 days by method: tag, mapping, identity or unresolved.

    Usage that the view duplicates is weighted accordingly, which avoids the join fan-out.
    """
    tables = MeteringTables(spark, source, DateRange.trailing(report_date))
    quantity = F.sum("usage_quantity").alias("quantity")
    fanout_factor = greatest("active_rows", lit(1))
    return (
        resolve_principals(tables.usage, tables.mapping, report_date, quantity)
        .groupBy("resolution_method")
        .agg(
            F.sum(col("row_count") * fanout_factor).alias("row_count"),
            round_two_places(F.sum(col("quantity") * fanout_factor)).alias(
                "total_dbus"
            ),
        )
        .withColumn("pct_rows", percent_of_total("row_count"))
    )


def mapping_reattribution_impact(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    report_date: date | None = None,
) -> DataFrame:
    """Report cost that the current and point-in-time mappings attribute to different tenants."""
    tables = MeteringTables(spark, source, dates)
    daily_costs = _aggregate_cost_by_principal(
        tables, isnull("tag_tenant"), "usage_date"
    )
    as_of_costs = with_tenant_as_of(daily_costs, tables.mapping, "usage_date").select(
        *daily_costs.columns,
        coalesce("mapped_tenant_id", "principal").alias("dated_tenant"),
    )
    reattributed_costs = (
        with_current_tenant(as_of_costs, tables.mapping, report_date, daily_costs)
        .withColumn("current_tenant", coalesce("mapped_tenant_id", "principal"))
        .filter("current_tenant != dated_tenant")
    )
    return _roll_up_principal_costs(
        reattributed_costs, month_of("usage_date"), "current_tenant", "dated_tenant"
    )


def tag_mapping_conflicts(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    report_date: date | None = None,
) -> DataFrame:
    """Report usage whose tag overrides a different mapped tenant, grouped by tenant pair.

    ``spelling_only`` flags pairs that differ only in case or surrounding spaces.
    """
    tables = MeteringTables(spark, source, dates)
    tagged_costs = _aggregate_cost_by_principal(
        tables, isnotnull("tag_tenant"), "tag_tenant"
    )
    mapped_costs = with_current_tenant(tagged_costs, tables.mapping, report_date)
    conflicts = _roll_up_principal_costs(
        mapped_costs.filter("tag_tenant != mapped_tenant_id"),
        "tag_tenant",
        "mapped_tenant_id",
    )
    is_normalized_match = normalize_tag("tag_tenant") == normalize_tag(
        "mapped_tenant_id"
    )
    return conflicts.withColumn("spelling_only", is_normalized_match)


def unmapped_principals(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    report_date: date | None = None,
) -> DataFrame:
    """List principals with no active mapping and the cost of their untagged finished statements.

    ``was_mapped`` flags principals whose mapping has expired.
    """
    tables = MeteringTables(spark, source, dates)
    hourly_groups = aggregate_hourly_groups(
        tables.finished_statements,
        principal_unless_tagged(),
        first_seen=F.min("start_time"),
        last_seen=F.max("start_time"),
    )
    hourly_totals = with_hour_totals(
        compute_hourly_cost(tables.warehouse_usage, tables.prices), hourly_groups
    )
    return (
        with_shares(
            hourly_groups.filter("principal IS NOT NULL"), hourly_totals, "left"
        )
        .groupBy("principal")
        .agg(
            F.sum("statements").alias("statements"),
            F.sum("cost_usd").alias("cost_usd"),
            count_distinct("warehouse_id").alias("warehouses"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(count_active_mappings(tables.mapping, report_date), "principal", "left")
        .filter(zeroifnull("active_rows") == 0)
        .withColumn("was_mapped", isnotnull("active_rows"))
        .withColumnRenamed("principal", "executed_by")
        .drop("active_rows")
    )


def mapping_suggestions(
    spark: SparkSession,
    source: Source,
    *,
    dates: DateRange = ALL_DATES,
    report_date: date | None = None,
    min_agreement: float = 0.8,
    min_statements: int = 3,
) -> DataFrame:
    """Suggest mapping rows for unmapped principals based on their statement tags.

    A tenant is suggested if it already exists in the mapping and appears in at least
    ``min_statements`` and a ``min_agreement`` fraction of the principal's tagged statements. This
    excludes accounts shared by many tenants.

    The output can be passed directly to ``tenant_mapping_load``. Each row is effective from the
    principal's first untagged statement or the end of its previous mapping, whichever is later.
    The principal type is the most recently mapped one, or is otherwise inferred from the name.
    """
    tables = MeteringTables(spark, source, dates)
    tag_counts = (
        tables.statements.filter("principal IS NOT NULL")
        .groupBy("principal", "tag_tenant")
        .agg(count("*").alias("count"), F.min("query_date").alias("first_date"))
    )
    is_tagged = isnotnull("tag_tenant")
    frequency_sort_key = when(is_tagged, struct(-col("count"), "tag_tenant"))
    principal_stats = tag_counts.groupBy("principal").agg(
        min_by("tag_tenant", frequency_sort_key).alias("tenant_id"),
        F.min(when(~is_tagged, col("first_date"))).alias("effective_from"),
        sum_where(~is_tagged, "count").alias("untagged_statements"),
        sum_where(is_tagged, "count").alias("tagged_statements"),
        F.max(when(is_tagged, col("count"))).alias("agreeing_statements"),
    )
    suggestions = (
        principal_stats.filter("untagged_statements > 0")
        .filter(col("agreeing_statements") >= min_statements)
        .filter(try_divide("agreeing_statements", "tagged_statements") >= min_agreement)
        .join(
            get_current_tenants(tables.mapping, report_date), "principal", "left_anti"
        )
    )
    has_valid_type = col("principal_type").isin(*PRINCIPAL_TYPES)
    mapping_history = tables.mapping.groupBy(
        col("principal_name").alias("principal")
    ).agg(
        F.max("effective_to").alias("mapped_until"),
        F.max(when(has_valid_type, struct("effective_from", "principal_type"))).alias(
            "last_mapped"
        ),
    )
    return (
        lookup_join(
            materialize_if_large(suggestions),
            get_known_tenants(tables.mapping),
            ["tenant_id"],
            "inner",
        )
        .join(mapping_history, "principal", "left")
        .select(
            col("principal").alias("principal_name"),
            coalesce("last_mapped.principal_type", infer_principal_type()).alias(
                "principal_type"
            ),
            "tenant_id",
            lit(None).cast("string").alias("tenant_name"),
            greatest("effective_from", "mapped_until").alias("effective_from"),
            lit(None).cast("date").alias("effective_to"),
            lit("Suggested from statement tags").alias("notes"),
            "untagged_statements",
            "tagged_statements",
            "agreeing_statements",
        )
    )


def _aggregate_cost_by_principal(
    tables: MeteringTables, condition: Column, key: str
) -> DataFrame:
    usage = with_cost(
        tables.usage.filter(condition & isnotnull("principal")), tables.prices
    )
    aggregations = count("*").alias("usage_rows"), F.sum("cost_usd").alias("cost_usd")
    return materialize_if_large(usage.groupBy("principal", key).agg(*aggregations))


def _roll_up_principal_costs(costs: DataFrame, *keys: Column | str) -> DataFrame:
    return costs.groupBy(*keys).agg(
        F.sum("usage_rows").alias("usage_rows"),
        count_distinct("principal").alias("principals"),
        F.sum("cost_usd").alias("cost_usd"),
    )
