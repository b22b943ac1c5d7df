"""Reports. Each takes ``(spark, source)`` and keyword parameters, and returns a DataFrame."""

from costloom.plans.checks.audits import (
    orphaned_query_causes,
    tenant_tag_audit,
    usage_retraction_audit,
)
from costloom.plans.checks.reconciliation import (
    attribution_completeness_check,
    billed_vs_allocated_check,
    billing_total_check,
    orphaned_query_check,
    self_check_run,
    tagging_hygiene_check,
)
from costloom.plans.spend.overview import (
    daily_sku_spend,
    spend_anomaly_days,
    spend_moving_average,
    spend_trend_forecast,
    workspace_product_cost,
)
from costloom.plans.spend.prices import price_change_impact, usage_pricing_audit
from costloom.plans.statements.costs import (
    cost_per_query,
    cost_per_query_mapped,
    overlap_weighted_query_cost,
    source_object_cost,
)
from costloom.plans.statements.detail import (
    cost_by_group_key,
    statement_cost_rank_all,
    statement_data_bars,
    statement_detail,
    statement_detail_page,
    statement_drilldown,
    top_cost_by_dimension,
    top_tenant_statements,
)
from costloom.plans.statements.sketches import (
    approx_active_principals,
    approx_busiest_sources,
    approx_tenant_query_cost,
    approx_warehouse_latency,
)
from costloom.plans.tenants.budgets import tenant_budget_burn
from costloom.plans.tenants.contention import tenant_queue_contention
from costloom.plans.tenants.mapping import (
    active_tenant_mapping,
    mapping_reattribution_impact,
    mapping_suggestions,
    resolver_hygiene_summary,
    tag_mapping_conflicts,
    unmapped_principals,
    usage_tenant_as_of,
    usage_tenant_resolver,
)
from costloom.plans.tenants.tags import (
    late_usage_restatement,
    tagged_share_trend,
    tenant_cost_by_tag,
    tenant_cost_change_causes,
    tenant_month_over_month,
    untagged_spend,
)
from costloom.plans.warehouses.costs import (
    serverless_migration_estimate,
    serverless_vs_classic,
    warehouse_cost,
    warehouse_cost_as_configured,
    warehouse_cost_by_grain,
)
from costloom.plans.warehouses.load import (
    auto_stop_comparison,
    warehouse_hour_ledger,
    warehouse_idle_runs,
    warehouse_peak_concurrency,
    warehouse_query_stats,
    warehouse_sizing_flags,
)

__all__ = [
    "active_tenant_mapping",
    "approx_active_principals",
    "approx_busiest_sources",
    "approx_tenant_query_cost",
    "approx_warehouse_latency",
    "attribution_completeness_check",
    "auto_stop_comparison",
    "billed_vs_allocated_check",
    "billing_total_check",
    "cost_by_group_key",
    "cost_per_query",
    "cost_per_query_mapped",
    "daily_sku_spend",
    "late_usage_restatement",
    "mapping_reattribution_impact",
    "mapping_suggestions",
    "orphaned_query_causes",
    "orphaned_query_check",
    "overlap_weighted_query_cost",
    "price_change_impact",
    "resolver_hygiene_summary",
    "self_check_run",
    "serverless_migration_estimate",
    "serverless_vs_classic",
    "source_object_cost",
    "spend_anomaly_days",
    "spend_moving_average",
    "spend_trend_forecast",
    "statement_cost_rank_all",
    "statement_data_bars",
    "statement_detail",
    "statement_detail_page",
    "statement_drilldown",
    "tag_mapping_conflicts",
    "tagged_share_trend",
    "tagging_hygiene_check",
    "tenant_budget_burn",
    "tenant_cost_by_tag",
    "tenant_cost_change_causes",
    "tenant_month_over_month",
    "tenant_queue_contention",
    "tenant_tag_audit",
    "top_cost_by_dimension",
    "top_tenant_statements",
    "unmapped_principals",
    "untagged_spend",
    "usage_pricing_audit",
    "usage_retraction_audit",
    "usage_tenant_as_of",
    "usage_tenant_resolver",
    "warehouse_cost",
    "warehouse_cost_as_configured",
    "warehouse_cost_by_grain",
    "warehouse_hour_ledger",
    "warehouse_idle_runs",
    "warehouse_peak_concurrency",
    "warehouse_query_stats",
    "warehouse_sizing_flags",
    "workspace_product_cost",
]
