"""Skew-aware joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from costloom.sources.files import estimate_input_bytes
from costloom.sources.shared_folder import is_small

# Fraction of fact rows sampled to count keys, and the minimum count for a key to be considered hot.
SAMPLE_FRACTION = 0.01
MIN_HOT_KEY_COUNT = 10

# Salt buckets are this many times smaller than a shuffle partition, so they distribute evenly.
SALT_BUCKETS_PER_PARTITION = 8

# Maximum lookup size per partition for a shuffled hash join, which avoids sorting the fact table.
HASHED_BYTES_PER_PARTITION = 8 * 1024 * 1024


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    sample_from: DataFrame | None = None,
    key_counts: DataFrame | None = None,
    spread_by: Sequence[str] | None = None,
    often_null: bool = False,
) -> DataFrame:
    """Equi-join on ``keys`` with an optional extra condition, mitigating data skew.

    ``how`` is "left", "inner", "left_semi" or "left_anti". The lookup is assumed to only filter and
    aggregate its input files, so it is broadcast if they pass the size check. Otherwise both sides
    are shuffled: fact rows with hot keys are salted across several tasks, and the matching lookup
    rows are replicated for each salt value.

    Hot keys are detected from ``key_counts`` (the keys and their ``count``) if provided, and
    otherwise from a sample of ``facts``. If ``facts`` is expensive to compute, pass its upstream
    DataFrame as ``sample_from``. Both options affect only partition balance, never the result.

    The salt is a hash of the ``spread_by`` columns, which should identify individual fact rows. It
    defaults to the input partition ID, which reads no extra columns and also spreads exact
    duplicates, but blocks predicate pushdown for downstream filters.

    Set ``often_null`` on a left join to let rows with null keys bypass the shuffle, at the cost of
    scanning ``facts`` twice.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of lookup rows")
    if is_small(lookup):
        return _join(facts, broadcast(lookup), keys, how, where)

    if often_null and how == "left":
        has_null_key = reduce(or_, map(isnull, keys))
        options = {
            "sample_from": sample_from,
            "key_counts": key_counts,
            "spread_by": spread_by,
        }
        joined = lookup_join(
            facts.filter(~has_null_key), lookup, keys, where=where, **options
        )
        return joined.unionByName(facts.filter(has_null_key), allowMissingColumns=True)

    num_partitions = _get_shuffle_partitions(facts.sparkSession)
    use_hash_join = (
        estimate_input_bytes(lookup) <= num_partitions * HASHED_BYTES_PER_PARTITION
    )
    if key_counts is None:
        source_df = facts if sample_from is None else sample_from
        key_counts = (
            source_df.select(*keys)
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy(*keys)
            .count()
        )

    hot_keys = _find_hot_keys(
        key_counts, keys, num_partitions * SALT_BUCKETS_PER_PARTITION
    )
    if hot_keys is not None:
        # Neither salt depends on row order, so a retried task partitions its rows the same way.
        salt_source = F.hash(*spread_by) if spread_by else spark_partition_id()
        num_buckets = coalesce("_pieces", lit(1))
        facts = _add_salt(facts, hot_keys, keys, pmod(salt_source, num_buckets))
        lookup = _add_salt(
            lookup, hot_keys, keys, explode(sequence(lit(0), num_buckets - 1))
        )
        keys = [*keys, "_salt"]
    lookup = lookup.hint("shuffle_hash") if use_hash_join else lookup
    return _join(facts, lookup, keys, how, where).drop("_salt")


def split_by_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with hot keys (too frequent for one task) and all other rows.

    Hot keys are detected by sampling. All rows for a key go to the same output. If there are no hot
    keys, the first output is an empty relation, so Spark prunes any operations built on it.
    """
    key_counts = df.select(*keys).sample(SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    hot_keys = _find_hot_keys(
        key_counts,
        keys,
        _get_shuffle_partitions(df.sparkSession) * SALT_BUCKETS_PER_PARTITION,
    )
    if hot_keys is None:
        return df.limit(0), df
    hot_keys = broadcast(hot_keys)
    is_hot = xxhash64(*keys) == col("_key_hash")
    return df.join(hot_keys, is_hot, "left_semi"), df.join(
        hot_keys, is_hot, "left_anti"
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], total_buckets: int
) -> DataFrame | None:
    """Return each hot key's hash and salt bucket count (``_pieces``), or None if no key is hot.

    A key is hot if it holds more than ``1 / total_buckets`` of the rows. There are therefore fewer
    hot keys than buckets regardless of data size, so the result is safe to broadcast.
    """
    key_fraction = col("count") / key_counts.select(F.sum("count")).scalar()
    num_buckets = ceil(key_fraction * total_buckets).cast("int")
    hot_keys = (
        key_counts.filter(col("count") >= MIN_HOT_KEY_COUNT)
        .select(xxhash64(*keys).alias("_key_hash"), num_buckets.alias("_pieces"))
        .filter("_pieces > 1")
        .groupBy("_key_hash")
        .agg(F.max("_pieces").alias("_pieces"))
        .toArrow()
    )
    return (
        key_counts.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    hashed = df.withColumn("_key_hash", xxhash64(*keys))
    joined = hashed.join(broadcast(hot_keys), "_key_hash", "left")
    return joined.withColumn("_salt", salt).drop("_key_hash", "_pieces")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    if where is None:
        return facts.join(lookup, list(keys), how)
    aliases = {key: f"_lookup_{key}" for key in keys}
    key_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    joined = facts.join(
        lookup.withColumnsRenamed(aliases), [*key_conditions, where], how
    )
    return joined.drop(*aliases.values())
