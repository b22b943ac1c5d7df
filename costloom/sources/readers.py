"""Batch and streaming readers that apply the declared schemas."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from costloom.sources.files import HadoopFolder
from costloom.sources.schemas import SCHEMAS
from costloom.sources.versioned import VersionedTable

# Location of the input tables: either a directory with a ``<table>.parquet`` file or directory per
# table, or a mapping from table name to a DataFrame, a catalog table name, or a path (any string
# with a slash) to Parquet files or to a versioned table maintained by one of the jobs.
Source = str | Mapping[str, DataFrame | str]


class MissingColumnsError(ValueError):
    """Raised when an input table is missing columns from its declared schema."""


def tables_in(source: Source) -> dict[str, DataFrame | str]:
    """Return ``source`` as a new dict keyed by table name, so that entries can be overridden."""
    if isinstance(source, Mapping):
        return dict(source)
    return {table: f"{source}/{table}.parquet" for table in SCHEMAS}


def read_table(
    spark: SparkSession, source: Source, table: str, *, verify: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Columns missing from Parquet files are read as null. With ``verify``, a file footer is checked
    first and missing columns raise ``MissingColumnsError``. Other source types are always verified.
    """
    table_source = tables_in(source)[table]
    if isinstance(table_source, DataFrame):
        return _conform_to_schema(table_source, table)
    if "/" not in table_source:
        return _conform_to_schema(spark.table(table_source), table)
    if (
        not table_source.endswith(".parquet")
        and (versioned_table := VersionedTable(spark, table_source)).exists
    ):
        return _conform_to_schema(versioned_table.read(), table)
    if verify:
        _require_columns(spark.read.parquet(table_source), table)
    return spark.read.schema(SCHEMAS[table]).parquet(table_source)


def read_stream(
    spark: SparkSession, source: Source, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream with its declared schema.

    A DataFrame source must already be streaming, for example parsed Kafka messages.
    """
    table_source = tables_in(source)[table]
    if isinstance(table_source, DataFrame):
        return _conform_to_schema(table_source, table)
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if "/" not in table_source:
        return _conform_to_schema(reader.table(table_source), table)
    # A streaming path must be a directory or a glob, so express a single file as a glob.
    parent_dir, _, name = table_source.rpartition("/")
    path = (
        f"{parent_dir}/{{{name}}}"
        if HadoopFolder(spark, parent_dir).is_file(name)
        else table_source
    )
    return reader.schema(SCHEMAS[table]).parquet(path)


def _conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate, select and cast the declared columns.

    Structs are not cast: their fields are read by name, so extra fields are allowed.
    """
    _require_columns(df, table)
    schema = StructType.fromDDL(SCHEMAS[table])
    casts = {
        field.name: col(field.name).cast(field.dataType)
        for field in schema
        if not isinstance(field.dataType, StructType)
    }
    return df.select(schema.names).withColumns(casts)


def _require_columns(df: DataFrame, table: str) -> None:
    required_columns = StructType.fromDDL(SCHEMAS[table]).names
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumnsError(
            f"{table} lacks the columns {', '.join(missing_columns)}"
        )
