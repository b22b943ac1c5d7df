"""Deliberately naive DuckDB SQL reference implementations of the queries.

Each query with an exact result has a ``<name>.sql`` file next to its code. The SQL uses windows,
correlated subqueries and cross joins that do not scale to large tables, which keeps it independent
of the Spark implementation it is tested against. It expects a view for each input table and may
use the CTEs in ``crosscheck_terms.sql``.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def with_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    ctes = (_PACKAGE_DIR / "crosscheck_terms.sql").read_text(encoding="utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def statements() -> dict[str, str]:
    """Return all self-contained reference SQL statements, keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/**/*.sql"))
    return {file.stem: with_ctes(file.read_text(encoding="utf-8")) for file in files}
