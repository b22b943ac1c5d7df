"""Helpers for running Arrow code on bounded-size batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Batches are sliced to this many bytes of text, because intermediate arrays are many times larger.
SLICE_BYTES = 1024 * 1024

# Spark's default batch of 10,000 documents would be held in off-heap memory several times over.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

# Results of small groups are buffered into batches of about this many rows.
GROUP_BATCH_ROWS = 4096

# One array or list per output column.
Columns = Sequence[Sequence]

State = TypeVar("State")
_worker_state: dict[tuple, Any] = {}


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitize_text(text_col).alias("text")
    )


def unused_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that does not already exist in ``df``."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_{prefix}{suffix}") not in existing
    )


def get_worker_state(build: Callable[[Any], State], model: Hashable) -> State:
    """Return ``build(model)``, cached across tasks on the same worker.

    Workers outlive jobs, so all operators share a single-entry cache that evicts the previous model.
    """
    if (build, model) not in _worker_state:
        _worker_state.clear()
        pa.default_memory_pool().release_unused()
        _worker_state[build, model] = build(model)
    return _worker_state[build, model]


def with_computed_columns(
    df: DataFrame, func: Callable[..., Columns], inputs: Sequence[Column], schema: str
) -> DataFrame:
    """Add the columns in ``schema``, replacing existing columns with the same names.

    ``func`` takes a slice of each input, sized by the first input, and returns the same number of
    rows. Only the inputs are serialised to Python, and Spark can still prune the other columns.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_batch(*arrays: pa.Array) -> pa.Array:
        parts = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0])
        )
        return pa.concat_arrays(
            [_to_record_batch(part, arrow_schema).to_struct_array() for part in parts]
        )

    # Spark would inline a deterministic UDF into any filter on its result and evaluate it twice.
    result_col = unused_column_name(df, "result")
    computed = df.withColumn(
        result_col, arrow_udf(process_batch, spark_schema).asNondeterministic()(*inputs)
    )
    return computed.withColumns(
        {name: col(result_col)[name] for name in spark_schema.names}
    ).drop(result_col)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    *,
    sized_by: str = "text",
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``, producing zero or more rows matching ``schema``."""
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[sized_by], slice_bytes):
                yield _to_record_batch(func(batch[row_slice]), arrow_schema)

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group, producing zero or more rows matching ``schema``.

    The caller must bound the group size, and keys must be non-null integers. Each Arrow batch holds
    many groups, which makes small groups far cheaper than with ``applyInArrow``.
    """
    spark_schema, arrow_schema = _prepare_arrow_execution(df.sparkSession, schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results, n_rows, n_bytes = [], 0, 0
        for group in _iter_groups(batches, keys):
            results.append(result := _to_record_batch(func(group), arrow_schema))
            n_rows += max(result.num_rows, 1)
            n_bytes += result.get_total_buffer_size()
            if n_rows >= GROUP_BATCH_ROWS or n_bytes >= SLICE_BYTES:
                yield pa.concat_batches(results)
                results, n_rows, n_bytes = [], 0, 0
        if results:
            yield pa.concat_batches(results)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, spark_schema)
    )


def _prepare_arrow_execution(
    spark: SparkSession, schema: str
) -> tuple[StructType, pa.Schema]:
    """Parse a DDL schema and configure the session for Python tasks.

    Limits the Arrow batch size unless it is already configured, and adds the package to the
    workers' ``PYTHONPATH`` in case it is checked out but not installed.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))
    spark_schema = StructType.fromDDL(schema)
    return spark_schema, to_arrow_schema(spark_schema)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of whole values, each exceeding ``slice_bytes`` by at most its last value."""
    if pa.types.is_list(values.type):
        sizes = pc.multiply(
            pc.list_value_length(values), values.type.value_type.byte_width
        )
    else:
        sizes = pc.binary_length(values)
    sizes = sizes.fill_null(0).to_numpy()
    starts = np.flatnonzero(np.diff((np.cumsum(sizes) - sizes) // slice_bytes)) + 1
    return (slice(*bounds) for bounds in pairwise([0, *starts.tolist(), len(values)]))


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    parts, current_key = [], None
    for batch in batches:
        key_values = np.column_stack([batch[key].to_numpy() for key in keys])
        starts = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *starts.tolist(), batch.num_rows]):
            key = key_values[start].tolist()
            if parts and key != current_key:
                yield parts[0] if len(parts) == 1 else pa.concat_batches(parts)
                parts = []
            parts.append(batch[start:end])
            current_key = key
    if parts:
        yield pa.concat_batches(parts)
