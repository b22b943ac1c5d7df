"""Warehouse state derived from the warehouse change log."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, create_map, lit

from costloom.operators.changes import latest
from costloom.operators.joins import lookup_join
from costloom.sources.shared_folder import materialize_if_large

WAREHOUSE_KEY = ("workspace_id", "warehouse_id")
UNKNOWN = "Unknown"

# Node count for each warehouse size. Unlisted sizes default to X-Small.
NODE_COUNTS = {
    "2X-Small": 2,
    "X-Small": 3,
    "Small": 5,
    "Medium": 9,
    "Large": 17,
    "X-Large": 35,
    "2X-Large": 67,
    "3X-Large": 131,
    "4X-Large": 259,
}


def node_count() -> Column:
    """Return the number of nodes for each row's ``warehouse_size``."""
    nodes_by_size = create_map(
        *(lit(item) for entry in NODE_COUNTS.items() for item in entry)
    )
    return coalesce(nodes_by_size[col("warehouse_size")], lit(NODE_COUNTS["X-Small"]))


def get_state_history(warehouses: DataFrame) -> DataFrame:
    """Return the change log with a status and a display name that disambiguates duplicate names."""
    return warehouses.selectExpr(
        *WAREHOUSE_KEY,
        "warehouse_name",
        "concat(warehouse_name, ' (id:', warehouse_id, ')') AS warehouse_name_display",
        "warehouse_type",
        "warehouse_size",
        "change_time",
        "if(delete_time IS NULL, 'Active', 'Deleted') AS wh_status",
    )


def extract_warehouse_ids(display_names: Iterable[str]) -> set[str]:
    """Extract all candidate warehouse IDs from the given display names."""
    return {
        match
        for name in display_names
        for match in re.findall(r"(?s) \(id:(?=(.*)\)\Z)", name)
    }


def get_latest_states(
    warehouses: DataFrame, keys: Sequence[str] = WAREHOUSE_KEY
) -> DataFrame:
    """Return the latest state per key. If keyed by ID alone, the highest workspace ID breaks ties."""
    return materialize_if_large(
        latest(get_state_history(warehouses), keys, ["change_time", "workspace_id"])
    )


def with_latest_state(
    df: DataFrame,
    warehouses: DataFrame,
    keys: Sequence[str] = WAREHOUSE_KEY,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Enrich rows with their warehouse's latest name, type, size and status.

    No rows are dropped or duplicated. A missing name defaults to the warehouse ID, and a missing
    type, size or status to "Unknown".
    """
    joined = lookup_join(
        df, get_latest_states(warehouses, keys), keys, sample_from=sample_from
    )
    enriched = joined.withColumn(
        "warehouse_name", coalesce("warehouse_name", "warehouse_id")
    )
    return enriched.fillna(UNKNOWN, ["warehouse_type", "warehouse_size", "wh_status"])
