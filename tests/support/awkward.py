"""Random tables with low-cardinality columns, so that edge cases occur in combination.

All data is synthetic, including the deliberately misspelled tags and invalid time ranges.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support.settings import DRILLDOWN
from tests.support.tables import (
    Row,
    parse_time,
    budget,
    tenant_mapping,
    price,
    request,
    statement,
    usage,
    warehouse,
    workspace,
)

PORTAL = "5d0c7a41e9b3f268"
WAREHOUSES = [PORTAL, PORTAL, "w1", "w2", "W2", "unlisted", ""]
WORKSPACES = [*DRILLDOWN["workspace_ids"], "ws1", "ws2"]
TENANTS = [*DRILLDOWN["tenant_keys"], "acme", "émile", *(f"t{n}" for n in range(9))]
TAGS = [
    *TENANTS,
    "",
    " ",
    "ACME",
    " acme ",
    "Émile",
    "～",
    "\U0001f600",
    "Untagged",
    "ann",
]
TAGS += ["Other (not top-N)", "Unattributable", "s0007"]
PRINCIPALS = [
    "ann",
    "Ann",
    "bob",
    "bob ",
    "robot",
    "robot",
    "acme",
    "",
    "cy",
    "di",
    "ed",
]

# Evenings just before date boundaries: year end, the start of the 30-day window, month end
# and the day after the report date.
EVENINGS = [
    "2024-11-03",
    "2024-12-31",
    "2025-01-16",
    "2025-01-31",
    "2025-02-09",
    "2025-02-16",
]
DAYS = ["2024-01-01", *EVENINGS, "2025-01-01", "2025-02-01", "2025-02-17", "2025-06-01"]
BUSY_HOUR = parse_time("2025-02-09 23:00")

PRICES = [
    price("0.5", "2020-01-01", "2025-01-01"),
    price("0.70000001", "2025-01-01", "2025-02-01 01:00"),
    price("0.61", "2025-01-31 23:00"),
    price("0.55", "2020-01-01", currency_code="EUR"),
    price("0.00000004", "2020-01-01", "2025-01-17", usage_unit="TOKEN"),
    price(None, "2025-01-17", "2025-02-01", usage_unit="TOKEN"),
    price("0.00000007", "2025-02-10", usage_unit="TOKEN"),
    price("3", "2020-01-01", sku_name="TWICE"),
    price(None, "2025-01-01", sku_name="TWICE"),
    price("9", "2025-02-01", "2025-02-01", sku_name="TWICE"),
    price("8", "2025-02-10", "2025-01-01", sku_name="TWICE"),
    price("2", "2020-01-01", sku_name="EURO", currency_code="EUR"),
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[Row]]:
    generator = _RandomRowGenerator(seed)
    warehouse_states = {
        _state_key(row): row for row in (generator.warehouse() for _ in range(40))
    }
    portal = warehouse(
        PORTAL, "Shared Portal", "2025-03-01", workspace_id=WORKSPACES[0]
    )
    same_id_warehouse = warehouse(PORTAL, "Namesake", "2025-03-01")
    mapping = [generator.mapping() for _ in range(24)]
    single_tenant_tags = [mapping[0]["tenant_id"]] * 4 + [None, ""]
    single_tenant_statements = [
        statement(f"l{n}", tenant=tag, executed_by="loyal")
        for n, tag in enumerate(single_tenant_tags)
    ]
    return {
        "billing_usage": generator.with_copies([generator.usage() for _ in range(700)]),
        "query_history": [generator.statement(f"s{i:04}") for i in range(1200)]
        + single_tenant_statements,
        "list_prices": PRICES,
        "warehouses": generator.with_copies(
            [*warehouse_states.values(), portal, same_id_warehouse]
        ),
        "workspaces": [workspace(), workspace("ws2", None), workspace("unused")],
        "tenant_key_mapping": generator.with_copies(mapping),
        "mapping_changes": generator.with_copies(
            [generator.request(i) for i in range(24)]
        ),
        "tenant_budgets": generator.with_copies(
            [generator.budget(i) for i in range(40)]
        ),
    }


def _state_key(row: Row) -> tuple:
    return row["workspace_id"], row["warehouse_id"], row["change_time"]


class _RandomRowGenerator(Random):
    def maybe(self, value: object, probability: float = 0.85) -> object:
        return value if self.random() < probability else None

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        self.shuffle(rows)
        return rows

    def time(self, step_minutes: int) -> datetime:
        start = parse_time(f"{self.choice(EVENINGS)} 20:00")
        return start + timedelta(minutes=self.randrange(0, 9 * 60, step_minutes))

    def tags(self) -> dict | None:
        tag = self.choice(TAGS)
        return self.choice(
            [None, {}, {"Tenant": tag}, {"tenant": None}, *[{"tenant": tag}] * 4]
        )

    def usage(self) -> Row:
        end = self.time(30) + timedelta(microseconds=self.choice([0, 0, 0, 1, -1]))
        start = end - timedelta(minutes=self.choice([60, 30, 30, 0, -5]))
        quantity = self.choice(
            [0, 1, -1, *(Decimal(self.randrange(10**8)) / 10**6 for _ in "abc")]
        )
        return usage(
            quantity,
            end,
            workspace_id=self.maybe(self.choice(WORKSPACES)),
            usage_start_time=start,
            usage_date=start.date() + timedelta(days=self.choice([0] * 9 + [1, -1])),
            billing_origin_product=self.choice(["SQL", "SQL", "SQL", "JOBS", "sql"]),
            sku_name=self.choice(["SQL_SKU"] * 4 + ["TWICE", "EURO", "sql_sku"]),
            usage_unit=self.choice(["DBU", "DBU", "DBU", "TOKEN"]),
            usage_metadata=self.maybe(
                {"warehouse_id": self.maybe(self.choice(WAREHOUSES))}
            ),
            custom_tags=self.tags(),
            identity_metadata=self.maybe(
                {"run_as": self.maybe(self.choice(PRINCIPALS))}
            ),
            record_type=self.choice(
                ["ORIGINAL"] * 4 + ["RETRACTION", "RESTATEMENT", "original"]
            ),
            ingestion_date=end.date()
            + timedelta(days=self.choice([0, 0, 1, 2, 40, -1])),
        )

    def statement(self, name: str) -> Row:
        busy_hour_time = BUSY_HOUR + timedelta(seconds=self.randrange(0, 3600, 20))
        start = self.choice([busy_hour_time, self.time(5), self.time(5)])
        seconds = self.choice(
            [-60, 0, 0.000001, 20, 20, 300, 300, 299.999999, 3600, 9000]
        )
        source_field = self.choice(
            ["dashboard_id", "notebook_id", "genie_space_id", "alert_id"]
        )
        query_source = {
            "job_info": self.maybe(
                {"job_id": self.maybe(self.choice(["1", "a:b"]))}, 0.3
            ),
            source_field: self.maybe(self.choice(["1", "2", ""]), 0.5),
            "sql_query_id": self.maybe("1", 0.3),
        }
        compute = {"warehouse_id": self.choice([*WAREHOUSES, "unbilled", None])}
        return statement(
            name,
            self.choice(
                [None, 0, 0, 1000, 1000, self.randrange(10**6), -self.randrange(999)]
            ),
            start,
            workspace_id=self.choice(WORKSPACES),
            executed_by=self.maybe(self.choice(PRINCIPALS)),
            execution_status=self.choice(
                ["FINISHED"] * 3 + ["FAILED", "CANCELED", "finished"]
            ),
            client_application=self.choice([None, "", "editor"]),
            from_result_cache=self.choice([None, True, False]),
            end_time=self.maybe(start + timedelta(seconds=seconds)),
            compute=self.maybe(compute, 0.95),
            query_source=self.maybe(query_source),
            query_tags=self.tags(),
            execution_duration_ms=self.choice([None, 0, -1, self.randrange(10**5)]),
            total_duration_ms=self.choice(
                [None, -5, 1023, 1024, self.randrange(10**5)]
            ),
            waiting_at_capacity_duration_ms=self.choice([None] * 6 + [0, 0, -1, 40]),
            read_bytes=self.choice([None, 0, -1, self.randrange(10**12)]),
            spilled_local_bytes=self.choice([None, 0] * 12 + [2**40]),
        )

    def warehouse(self) -> Row:
        return warehouse(
            self.choice([PORTAL, "w1", "w2", ""]),
            self.maybe(self.choice(["Main", "Spare (id:w1)", "Größe"])),
            self.time(30),
            workspace_id=self.choice(WORKSPACES),
            warehouse_type=self.maybe(
                self.choice(["PRO", "PRO_SERVERLESS", "serverless"])
            ),
            warehouse_size=self.maybe(
                self.choice(["2X-Small", "Large", "4X-Large", "Huge"])
            ),
            delete_time=self.maybe(self.time(30), 0.3),
        )

    def mapping(self) -> Row:
        return tenant_mapping(
            self.choice(PRINCIPALS[:-1]),
            self.choice(TENANTS),
            self.choice(DAYS),
            self.maybe(self.choice(DAYS), 0.75),
            principal_type=self.choice(["SP", "USER", "GROUP"] * 3 + ["user"]),
            tenant_name=self.maybe("Some Name", 0.5),
        )

    def budget(self, budget_id: int) -> Row:
        return budget(
            budget_id,
            self.choice(TAGS),
            self.choice([0, self.randrange(400), self.randrange(400)]),
            self.choice([None, "0.1250", "1"]),
            self.choice(DAYS),
            self.maybe(self.choice(DAYS), 0.4),
        )

    def request(self, change_id: int) -> Row:
        return request(
            change_id,
            self.maybe(self.choice([*PRINCIPALS[:5], "newcomer"]), 0.9),
            self.maybe(self.choice(TENANTS), 0.9),
            self.maybe(self.choice(DAYS[2:7]), 0.9),
            principal_type=self.choice(["SP", "USER", "GROUP"] * 3 + ["sp", None]),
            notes=self.maybe('a "quoted"\nnote', 0.3),
        )
