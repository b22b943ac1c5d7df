"""Resolve a row's owner and query source from the first non-null field in precedence order.

The expressions read ``tag_tenant`` and ``principal``, plus ``mapped_tenant_id`` when the principal
mapping applies. Strings are not normalized, so an empty tag still counts as a tag.
"""

from __future__ import annotations

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, translate, trim, when

UNTAGGED = "Untagged"
UNATTRIBUTABLE = "Unattributable"
PRINCIPAL_TYPES = ("SP", "USER", "GROUP")

# Query source types and their id fields, in precedence order.
SOURCE_FIELDS = {
    "JOB": "query_source.job_info.job_id",
    "DASHBOARD": "query_source.dashboard_id",
    "NOTEBOOK": "query_source.notebook_id",
    "GENIE": "query_source.genie_space_id",
    "ALERT": "query_source.alert_id",
    "SAVED_QUERY": "query_source.sql_query_id",
}


def source_type() -> Column:
    """Return the type of object that issued a statement, or DIRECT if there is none."""
    return _first_non_null_label(SOURCE_FIELDS, "DIRECT")


def source_id() -> Column:
    """Return the id of the object that issued a statement, or null if there is none."""
    return coalesce(*SOURCE_FIELDS.values())


def tag_or_untagged() -> Column:
    """Return the tenant tag, or "Untagged" if it is null."""
    return coalesce("tag_tenant", lit(UNTAGGED))


def tagging_status() -> Column:
    """Classify a usage row by its own attribution fields, before any mapping is applied."""
    return _first_non_null_label(
        {"TAG": "tag_tenant", "IDENTITY_FALLBACK": "principal"}, "UNATTRIBUTABLE"
    )


def resolve_owner() -> Column:
    """Return the first non-null of tag, mapped tenant and principal, or "Unattributable"."""
    return coalesce("tag_tenant", "mapped_tenant_id", "principal", lit(UNATTRIBUTABLE))


def owner_resolution_method() -> Column:
    """Return the attribution tier used by :func:`resolve_owner`."""
    tiers = {
        "TAG": "tag_tenant",
        "MAPPING": "mapped_tenant_id",
        "FALLBACK_IDENTITY": "principal",
    }
    return _first_non_null_label(tiers, "UNATTRIBUTABLE")


def resolve_statement_tenant(*, mapped: bool = False) -> Column:
    """Coalesce a statement's tag, mapped tenant (if ``mapped``) and principal. May be null."""
    return coalesce(*_statement_tiers(mapped).values(), "principal")


def statement_tenant_method(*, mapped: bool = False) -> Column:
    """Return the attribution tier used by :func:`resolve_statement_tenant`."""
    return _first_non_null_label(_statement_tiers(mapped), "FALLBACK_IDENTITY")


def statement_tenant_columns(*, mapped: bool = False) -> dict[str, Column]:
    """Return a statement's ``tenant_key`` and ``tenant_resolution_method`` expressions."""
    return {
        "tenant_key": resolve_statement_tenant(mapped=mapped),
        "tenant_resolution_method": statement_tenant_method(mapped=mapped),
    }


def principal_unless_tagged() -> Column:
    """Null out ``principal`` where a tag takes precedence, to reduce grouping cardinality."""
    return expr("CASE WHEN tag_tenant IS NULL THEN principal END").alias("principal")


def infer_principal_type() -> Column:
    """Classify ``principal`` by format: SP for a UUID, USER for an email, otherwise GROUP."""
    is_uuid = col("principal").rlike(
        r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"
    )
    return (
        when(is_uuid, "SP")
        .when(col("principal").contains("@"), "USER")
        .otherwise("GROUP")
    )


def normalize_tag(tag: Column | str) -> Column:
    """Trim spaces and lowercase ASCII letters, to help detect misspelt tags."""
    return translate(trim(tag), ascii_uppercase, ascii_lowercase)


def _statement_tiers(mapped: bool) -> dict[str, str]:
    return {"QUERY_TAG": "tag_tenant"} | (
        {"MAPPING": "mapped_tenant_id"} if mapped else {}
    )


def _first_non_null_label(fields: Mapping[str, str], default: str) -> Column:
    """Return the label of the first non-null field, or ``default`` if all are null."""
    cases = " ".join(
        f"WHEN {field} IS NOT NULL THEN '{label}'" for label, field in fields.items()
    )
    return expr(f"CASE {cases} ELSE '{default}' END")
