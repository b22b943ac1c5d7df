"""Structured Streaming jobs that incrementally update tables and accept arbitrarily late data.

Billing corrections arrive weeks late and must still be applied, so no watermark could safely evict
the state of a streaming aggregation. These streams are therefore stateless and use the result
table as their state: each micro-batch is merged into the date partitions that it affects.

Each job takes ``(spark, source)``, stores its table under ``target``, and resumes from there.
"""

from costloom.streaming.statements import stream_cost_per_query, stream_orphaned_queries
from costloom.streaming.usage import (
    stream_tenant_daily_cost,
    stream_usage_dedup,
    stream_warehouse_hour_cost,
)
from costloom.streaming.warehouses import (
    stream_warehouse_sessions,
    stream_warehouse_snapshot,
)

__all__ = [
    "stream_cost_per_query",
    "stream_orphaned_queries",
    "stream_tenant_daily_cost",
    "stream_usage_dedup",
    "stream_warehouse_hour_cost",
    "stream_warehouse_sessions",
    "stream_warehouse_snapshot",
]
