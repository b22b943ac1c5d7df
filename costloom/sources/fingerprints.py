"""Per-day input fingerprints, used to detect days whose results are stale.

Unlike a high-water mark, a fingerprint also detects late statements, redelivered usage and
corrected prices, none of which carry a new date. It is a sum of row hashes, so it can be stored
per file.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, xxhash64

from costloom.sources.readers import Source, read_table, tables_in
from costloom.sources.shared_folder import materialize_if_large
from costloom.sources.versioned import VersionedTable


def row_hash(columns: Sequence[Column | str]) -> Column:
    """Return a summable ``hash`` column. Spark's hash skips nulls, so null flags are hashed too."""
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(38,0)").alias("hash")


def compute_fingerprints(
    source: Source,
    table: str,
    add_hash_columns: Callable[[DataFrame], DataFrame],
    cache_table: VersionedTable,
) -> DataFrame:
    """Sum the ``hash`` of an input table's rows per file, ``day`` and ``arrival``.

    ``add_hash_columns`` adds ``hash``, ``day`` and ``arrival``. For a table given by path, the sums
    are cached in ``cache_table``, and a file is reread only if its size or modification time changes.
    """
    df = read_table(cache_table.spark, source, table)
    table_source = tables_in(source)[table]

    def sum_hashes(files_df: DataFrame) -> DataFrame:
        return (
            add_hash_columns(files_df)
            .groupBy("file", "day", "arrival")
            .agg(F.sum("hash").alias("hash"))
        )

    if (
        isinstance(table_source, DataFrame)
        or "/" not in table_source
        or not (paths := df.inputFiles())
    ):
        return materialize_if_large(sum_hashes(df.withColumn("file", lit(0))))

    file_hash = xxhash64(
        *(f"_metadata.file_{field}" for field in ("path", "size", "modification_time"))
    )
    listing_df = (
        cache_table.spark.read.format("binaryFile")
        .load(paths)
        .select(file_hash.alias("file"))
    )
    current_hashes = _get_input_file_hashes(listing_df)
    cached_hashes = (
        _get_input_file_hashes(cache_table.read()) if cache_table.exists else set()
    )
    if current_hashes != cached_hashes:
        # Spark evaluates metadata filters against its file listing, so pruned files are not opened.
        sums_df = sum_hashes(
            df.filter(file_hash.isin(current_hashes - cached_hashes)).withColumn(
                "file", file_hash
            )
        )
        if cache_table.exists:
            sums_df = sums_df.union(
                cache_table.read().dropna().filter(col("file").isin(current_hashes))
            )
        # Include the listing so that files with no relevant rows are also recorded in the cache.
        cache_table.replace(sums_df.unionByName(listing_df, allowMissingColumns=True))
    return cache_table.read().dropna()


def _get_input_file_hashes(df: DataFrame) -> set[int]:
    """Collect one hash per input file, which is less data than Spark holds to plan a scan."""
    return set(df.select("file").distinct().toArrow()["file"].to_pylist())
