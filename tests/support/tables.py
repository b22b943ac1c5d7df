"""Builders for input rows. All names, addresses and amounts in the tests are synthetic."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DAY = pa.date32()
_WHOLE = pa.int64()
_TAGS_TYPE = pa.map_(_TEXT, _TEXT)
_SOURCE_IDS = [
    "dashboard_id",
    "notebook_id",
    "genie_space_id",
    "alert_id",
    "sql_query_id",
]
_MEASURES = [
    "total_task_duration_ms",
    "execution_duration_ms",
    "total_duration_ms",
    "waiting_at_capacity_duration_ms",
    "read_rows",
    "produced_rows",
    "read_bytes",
    "written_bytes",
    "spilled_local_bytes",
]

# Arrow types of all non-string columns.
_COLUMN_TYPES = {
    **dict.fromkeys(
        ["usage_date", "ingestion_date", "effective_from", "effective_to"], _DAY
    ),
    **dict.fromkeys(
        ["usage_start_time", "usage_end_time", "start_time", "end_time"], _TIME
    ),
    **dict.fromkeys(
        ["price_start_time", "price_end_time", "change_time", "delete_time"], _TIME
    ),
    **dict.fromkeys([*_MEASURES, "change_id", "budget_id"], _WHOLE),
    **dict.fromkeys(["custom_tags", "query_tags"], _TAGS_TYPE),
    **dict.fromkeys(["usage_metadata", "compute"], pa.struct({"warehouse_id": _TEXT})),
    "usage_quantity": pa.decimal128(18, 6),
    "monthly_budget_usd": pa.decimal128(18, 2),
    "discount": pa.decimal128(5, 4),
    "identity_metadata": pa.struct({"run_as": _TEXT}),
    "pricing": pa.struct(
        {"effective_list": pa.struct({"default": pa.decimal128(18, 8)})}
    ),
    "from_result_cache": pa.bool_(),
    "query_source": pa.struct(
        {"job_info": pa.struct({"job_id": _TEXT})} | dict.fromkeys(_SOURCE_IDS, _TEXT)
    ),
}

_id_counter = count()
Row = dict[str, object]


def parse_time(value: str | datetime | None) -> datetime | None:
    """Parse an ISO timestamp. The date defaults to 2025-02-03 for time-only strings."""
    if not isinstance(value, str):
        return value
    return datetime.fromisoformat(value if "-" in value else f"2025-02-03 {value}")


def parse_date(value: str | date | None) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def usage(
    quantity=1, end="10:30", *, warehouse="w1", tenant=None, run_as=None, **columns
) -> Row:
    start = parse_time(end) - timedelta(minutes=30)
    return {
        "usage_record_id": f"u{next(_id_counter):06}",
        "workspace_id": "ws1",
        "usage_date": start.date(),
        "usage_start_time": start,
        "usage_end_time": parse_time(end),
        "billing_origin_product": "SQL",
        "sku_name": "SQL_SKU",
        "usage_unit": "DBU",
        "usage_quantity": Decimal(str(quantity)),
        "usage_metadata": {"warehouse_id": warehouse},
        "custom_tags": {} if tenant is None else {"tenant": tenant},
        "identity_metadata": {"run_as": run_as},
        "record_type": "ORIGINAL",
        "ingestion_date": parse_time(end).date(),
    } | columns


def statement(
    name, task_ms=1, start="10:15", *, warehouse="w1", tenant=None, **columns
) -> Row:
    return {
        "statement_id": name,
        "workspace_id": "ws1",
        "executed_by": None,
        "execution_status": "FINISHED",
        "client_application": None,
        "from_result_cache": None,
        "start_time": parse_time(start),
        "end_time": None,
        "compute": {"warehouse_id": warehouse},
        "query_source": None,
        "query_tags": None if tenant is None else {"tenant": tenant},
        **dict.fromkeys(_MEASURES),
        "total_task_duration_ms": task_ms,
    } | columns


def price(amount=1, start="2020-01-01", end=None, **columns) -> Row:
    unit_price = None if amount is None else Decimal(str(amount))
    return {
        "sku_name": "SQL_SKU",
        "usage_unit": "DBU",
        "currency_code": "USD",
        "price_start_time": parse_time(start),
        "price_end_time": parse_time(end),
        "pricing": {"effective_list": {"default": unit_price}},
    } | columns


def warehouse(warehouse_id="w1", name="Main", changed="2024-01-01", **columns) -> Row:
    return {
        "warehouse_id": warehouse_id,
        "workspace_id": "ws1",
        "warehouse_name": name,
        "warehouse_type": "PRO",
        "warehouse_size": "Small",
        "change_time": parse_time(changed),
        "delete_time": None,
    } | columns


def workspace(workspace_id="ws1", name="First") -> Row:
    return {"workspace_id": workspace_id, "workspace_name": name}


def tenant_mapping(
    principal="ann", tenant="acme", start="2024-01-01", end=None, **columns
) -> Row:
    return {
        "principal_name": principal,
        "principal_type": "USER",
        "tenant_id": tenant,
        "tenant_name": None,
        "effective_from": parse_date(start),
        "effective_to": parse_date(end),
        "notes": None,
    } | columns


def request(
    change_id=1, principal="ann", tenant="acme", start="2025-01-01", **columns
) -> Row:
    row = {"change_id": change_id} | tenant_mapping(principal, tenant, start, **columns)
    del row["effective_to"]
    return row


def budget(
    budget_id=1, tenant="acme", amount=100, discount=None, start="2024-01-01", end=None
) -> Row:
    return {
        "budget_id": budget_id,
        "tenant_id": tenant,
        "effective_from": parse_date(start),
        "effective_to": parse_date(end),
        "monthly_budget_usd": Decimal(amount),
        "discount": discount and Decimal(discount),
    }


_EXAMPLE_ROWS = {
    "billing_usage": usage(),
    "query_history": statement("example"),
    "list_prices": price(),
    "warehouses": warehouse(),
    "workspaces": workspace(),
    "tenant_key_mapping": tenant_mapping(),
    "mapping_changes": request(),
    "tenant_budgets": budget(),
}


def append_input_file(source: str | Path, table: str, rows: Sequence[Row]) -> None:
    """Append rows to an input table as a single Parquet file."""
    schema = pa.schema(
        {name: _COLUMN_TYPES.get(name, _TEXT) for name in _EXAMPLE_ROWS[table]}
    )
    folder = Path(source, f"{table}.parquet")
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, schema), folder / f"{uuid.uuid4().hex}.parquet"
    )


def write_tables(folder: Path, **tables: Sequence[Row]) -> str:
    """Write all input tables, splitting the larger ones across multiple files."""
    tables = dict.fromkeys(_EXAMPLE_ROWS, ()) | {"list_prices": [price()]} | tables
    for table, rows in tables.items():
        num_files = 3 if len(rows) > 100 else 1
        for file_index in range(num_files):
            append_input_file(folder, table, rows[file_index::num_files])
    return str(folder)
