"""Batch jobs that maintain stored tables. Each is safe to interrupt and rerun.

A job takes ``(spark, source)`` and writes its tables under the ``target`` directory. Without a
target, it performs a trial run in a new subdirectory of the shared folder.
"""

from costloom.jobs.chargeback import monthly_tenant_chargeback, tenant_bill_adjustments
from costloom.jobs.dashboard import dashboard_refresh
from costloom.jobs.export import tenant_cost_export
from costloom.jobs.mapping import (
    tenant_mapping_apply_changes,
    tenant_mapping_load,
    tenant_setup_run,
)
from costloom.jobs.publish import catalog_publish
from costloom.jobs.statement_tables import cost_per_query_refresh, cost_per_query_table
from costloom.jobs.usage import priced_usage_ledger, usage_ingest

__all__ = [
    "catalog_publish",
    "cost_per_query_refresh",
    "cost_per_query_table",
    "dashboard_refresh",
    "monthly_tenant_chargeback",
    "priced_usage_ledger",
    "tenant_bill_adjustments",
    "tenant_cost_export",
    "tenant_mapping_apply_changes",
    "tenant_mapping_load",
    "tenant_setup_run",
    "usage_ingest",
]
