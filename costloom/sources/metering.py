"""Metering tables, flattened for use by the operators.

Usage and statements both get ``warehouse_id``, ``hour_start``, ``tag_tenant`` and ``principal``,
so that the same operators can join them by hour and resolve their tenants.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from costloom.functions.attribution import (
    source_id,
    source_type,
    statement_tenant_columns,
)
from costloom.functions.filters import (
    is_finished,
    is_warehouse_usage,
    matches_selection,
    in_date_range,
)
from costloom.functions.times import truncate_to_hour
from costloom.params import ALL, ALL_DATES, DateRange, Selection
from costloom.sources.readers import Source, read_table

TENANT_TAG = "tenant"
BILLING_CURRENCY = "USD"


def flatten_usage(billing_usage: DataFrame) -> DataFrame:
    """Add the derived usage columns. Usage is assigned to the hour in which it ends."""
    return billing_usage.withColumns(
        {
            "warehouse_id": col("usage_metadata.warehouse_id"),
            "hour_start": truncate_to_hour("usage_end_time"),
            "tag_tenant": col(f"custom_tags.{TENANT_TAG}"),
            "principal": col("identity_metadata.run_as"),
        }
    )


def flatten_statements(query_history: DataFrame) -> DataFrame:
    """Add the derived statement columns. A statement is assigned to the hour in which it starts.

    ``compute_ms`` is the cost allocation weight: the statement's total task duration, falling back
    to its execution duration. ``tenant_key`` is the tenant derived from the statement alone,
    without the tenant mapping.
    """
    return query_history.withColumns(
        {
            "warehouse_id": col("compute.warehouse_id"),
            "hour_start": truncate_to_hour("start_time"),
            "tag_tenant": col(f"query_tags.{TENANT_TAG}"),
            "principal": col("executed_by"),
            "query_date": col("start_time").cast("date"),
            "compute_ms": coalesce(
                "total_task_duration_ms", "execution_duration_ms", lit(0)
            ),
            "queue_ms": coalesce("waiting_at_capacity_duration_ms", lit(0)),
            "query_source_type": source_type(),
            "query_source_id": source_id(),
        }
    ).withColumns(statement_tenant_columns())


@dataclass(frozen=True)
class MeteringTables:
    """The input tables for one run, filtered to its date range and warehouses."""

    spark: SparkSession
    source: Source
    dates: DateRange = ALL_DATES
    warehouse_ids: Selection = ALL

    def table(self, name: str) -> DataFrame:
        """Read an input table without flattening or filtering it."""
        return read_table(self.spark, self.source, name)

    def narrow(self, df: DataFrame, date_col: str) -> DataFrame:
        """Filter ``df`` to this run's warehouses and to its date range on ``date_col``."""
        return df.filter(
            in_date_range(date_col, self.dates)
            & matches_selection("warehouse_id", self.warehouse_ids)
        )

    @cached_property
    def usage(self) -> DataFrame:
        """Usage of all products."""
        return self.narrow(flatten_usage(self.table("billing_usage")), "usage_date")

    @cached_property
    def warehouse_usage(self) -> DataFrame:
        """Usage of SQL warehouses."""
        return self.usage.filter(is_warehouse_usage())

    @cached_property
    def statements(self) -> DataFrame:
        """Statements from all compute types."""
        return self.narrow(
            flatten_statements(self.table("query_history")), "query_date"
        )

    @cached_property
    def warehouse_statements(self) -> DataFrame:
        """Statements of any status that ran on a warehouse."""
        return self.statements.filter("warehouse_id IS NOT NULL")

    @cached_property
    def finished_statements(self) -> DataFrame:
        """Statements that ran to completion on a warehouse."""
        return self.warehouse_statements.filter(is_finished())

    @cached_property
    def all_prices(self) -> DataFrame:
        """Price periods in every currency, with the effective list price as ``unit_price``."""
        prices_df = self.table("list_prices")
        unit_price = expr("try_cast(pricing.effective_list.default AS DECIMAL(18, 8))")
        return prices_df.withColumn("unit_price", unit_price).drop("pricing")

    @cached_property
    def prices(self) -> DataFrame:
        """Price periods in the billing currency."""
        prices_df = self.all_prices.filter(col("currency_code") == BILLING_CURRENCY)
        return prices_df.drop("currency_code")

    @cached_property
    def warehouses(self) -> DataFrame:
        """The change log of warehouse configurations."""
        return self.table("warehouses").filter(
            matches_selection("warehouse_id", self.warehouse_ids)
        )

    @cached_property
    def mapping(self) -> DataFrame:
        """The effective-dated mapping from principals to tenants."""
        return self.table("tenant_key_mapping")
