"""Clustering of similar texts from hash buckets, without enumerating every pair in a bucket.

A *node* is a distinct word sequence identified by its 64-bit digest, so exact duplicates share a
node. The smallest node in a bucket is its *leader*, and all buckets with the same leader form a
*neighbourhood*. Any two colliding nodes therefore share at least one neighbourhood.

Neighbourhoods are verified in blocks of bounded size. Each block only checks edges between
different components and emits a star graph for each merged component. For neighbourhoods that span
several blocks, an exact second pass finds the remaining cross-block edges. It prunes nodes with too
many exclusive shingles to match any other, and skips comparisons within the largest component. This
keeps the cost linear for large groups of near duplicates or of texts that only share boilerplate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from costloom.llm.bloom import BloomFilter
from costloom.llm.frames import Columns, map_groups, map_slices
from costloom.llm.words import to_list_array, find_run_starts
from costloom.operators.components import connected_components
from costloom.operators.joins import lookup_join
from costloom.sources.shared_folder import materialize

# Target number of texts per block. Texts longer than TEXT_WORDS words count proportionally more.
BLOCK_TEXTS = 512
TEXT_WORDS = 1024

_SHARD_TOKENS = 1 << 20
_MATRIX_CELLS = 1 << 22
_ROUNDING_TOLERANCE = 1e-9


class Similarity(Protocol):
    """A similarity measure on word hash sequences, bounded above by the shared token fraction."""

    threshold: float

    def tokens(self, words: np.ndarray) -> np.ndarray:
        """Return distinct 64-bit tokens, at most as many as there are words."""

    def upper_bound(
        self, n_common: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum similarity given two texts' token counts and common token count."""

    def confirm(self, words: np.ndarray, other_words: np.ndarray) -> bool:
        """Return whether a pair that passed the upper-bound filter actually meets the threshold."""


def required_sketch_count(collision_prob: float, recall: float) -> int:
    """Return how many independent sketches are needed to collide with probability ``recall``."""
    if not (0 < collision_prob <= 1 and 0 < recall < 1):
        raise ValueError(
            "the similarity must be above 0 and at most 1, the recall between them"
        )
    return (
        1
        if collision_prob == 1
        else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
    )


def find_collisions(keyed: DataFrame, member_col: str) -> DataFrame:
    """Return rows whose ``key`` has multiple ``member_col`` values, with the min as ``leader``."""
    buckets = keyed.groupBy("key").agg(
        F.min(member_col).alias("leader"),
        F.max(member_col).alias("last"),
        count("*").alias("count"),
    )
    collisions = materialize(buckets.filter(col("leader") != col("last")).drop("last"))
    candidates, _ = BloomFilter.of(collisions, col("key")).split(keyed, col("key"))
    leaders = collisions.drop("count")
    return lookup_join(
        candidates,
        leaders,
        ["key"],
        "inner",
        key_counts=collisions,
        spread_by=["doc_id"],
    )


def find_similar_components(
    sketches: DataFrame,
    load_words: Callable[[DataFrame], DataFrame],
    similarity: Similarity,
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Find connected components of similar nodes that share a bucket, as ``node``, ``component``.

    ``sketches`` has each text's ``doc_id``, ``node``, ``n_words`` and bucket ``keys``.
    ``load_words`` takes rows with a ``doc_id`` and returns ``node`` and ``words`` (32-bit word
    hashes) for at least those documents.
    """
    weight = greatest(col("n_words") / TEXT_WORDS, lit(1)) / block_texts
    keyed = sketches.select("doc_id", "node", "n_words", explode("keys").alias("key"))
    members = materialize(
        find_collisions(keyed, "node")
        .groupBy("leader", "node", "n_words")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("weight", least(weight, lit(0.5)).cast("decimal(12, 9)"))
    )
    words = materialize(
        _prefilter_words(members, load_words(members)).dropDuplicates(["node"])
    )

    def find_edges(tiles: DataFrame, words: DataFrame) -> DataFrame:
        tile_words = tiles.select("tile", "node", "component").join(
            words.hint("merge"), "node"
        )
        schema = "node long, component long"
        return map_groups(tile_words, ["tile"], partial(_link_tile, similarity), schema)

    block_counts = members.groupBy("leader").agg(
        _block_count(F.sum("weight")).alias("n_blocks")
    )
    oversized = materialize(block_counts.filter(col("n_blocks") > 1))
    members = lookup_join(members, oversized, ["leader"], spread_by=["node"]).fillna(
        1, "n_blocks"
    )
    components = connected_components(
        find_edges(_assign_block_tiles(members), words), "node", "component"
    )
    if oversized.isEmpty():
        return components

    candidates = _prune_isolated_nodes(
        members.filter(col("n_blocks") > 1), words, similarity
    )
    candidates = materialize(
        _with_component(candidates.join(components, "node", "left"))
    )
    cross_tiles = _crossing_tiles(candidates)
    cross_edges = materialize(
        find_edges(cross_tiles, _prefilter_words(cross_tiles, words))
    )
    if cross_edges.isEmpty():
        return components
    return connected_components(components.union(cross_edges), "node", "component")


def with_duplicate_classes(
    df: DataFrame, components: DataFrame, id_col: str
) -> DataFrame:
    """Add ``class_id`` and ``class_size`` to an already materialized DataFrame.

    These are the minimum id and the row count of the component that contains the row's node.
    """
    df = materialize(
        _with_component(lookup_join(df, components, ["node"], spread_by=[id_col]))
    )
    classes = materialize(
        df.groupBy("component")
        .agg(F.min(id_col).alias("class_id"), count("*").alias("count"))
        .filter(col("count") > 1)
    )
    joined = lookup_join(
        df, classes, ["component"], key_counts=classes, spread_by=[id_col]
    )
    return joined.withColumns(
        {
            "class_id": coalesce("class_id", id_col),
            "class_size": coalesce("count", lit(1)),
        }
    ).drop("component", "count")


def _prefilter_words(df: DataFrame, words: DataFrame) -> DataFrame:
    """Bloom-filter ``words`` by the nodes in ``df`` to reduce shuffle. May keep false positives."""
    return BloomFilter.of(df, col("node")).split(words, col("node"))[0]


def _with_component(df: DataFrame) -> DataFrame:
    return df.withColumn("component", coalesce("component", "node"))


def _block_count(weight: Column) -> Column:
    return ceil(weight).cast("long")


def _block_index(n_blocks_col: str) -> Column:
    return pmod(xxhash64("leader", "node"), col(n_blocks_col))


def _assign_block_tiles(members: DataFrame) -> DataFrame:
    """Assign each member to one block of its neighbourhood and replicate the leader to all."""
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    assigned_block = array(_block_index("n_blocks"))
    blocks = when(col("node") == col("leader"), all_blocks).otherwise(assigned_block)
    return members.withColumn("block", explode(blocks)).withColumns(
        {"tile": xxhash64("leader", "block"), "component": col("node")}
    )


def _crossing_tiles(crowd: DataFrame) -> DataFrame:
    """Pair blocks so each node outside the largest component is compared with every other node."""
    component_weights = crowd.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = component_weights.groupBy("leader").agg(
        F.max(struct("weight", "component"))["component"].alias("largest"),
        _block_count(F.max("weight")).alias("n_inner"),
        _block_count(F.sum("weight") - F.max("weight")).alias("n_outer"),
    )
    block_counts = materialize(block_counts.filter(col("n_outer") > 0))
    crowd = lookup_join(crowd, block_counts, ["leader"], "inner", spread_by=["node"])
    in_largest = col("component") == col("largest")
    n_outer = col("n_outer")
    block = when(in_largest, n_outer + _block_index("n_inner")).otherwise(
        _block_index("n_outer")
    )
    n_partners = when(in_largest, n_outer).otherwise(n_outer + col("n_inner"))
    paired = crowd.withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
    tile = xxhash64("leader", least(block, "partner"), greatest(block, "partner"))
    return paired.withColumn("tile", tile)


def _prune_isolated_nodes(
    crowd: DataFrame, words: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes with too many exclusive tokens to meet the threshold with any other node."""
    n_shards = crowd.select(F.sum("n_words")).first()[0] // _SHARD_TOKENS + 1
    sharded = map_slices(
        _prefilter_words(crowd, words).join(crowd, "node", "left_semi"),
        partial(_shard_tokens, similarity, n_shards),
        "shard long, tokens array<long>, nodes array<long>, counts array<long>",
        sized_by="words",
    )
    exclusive_counts = map_groups(
        sharded, ["shard"], _count_exclusive_tokens, "node long, n_own long"
    )
    joined = crowd.join(
        exclusive_counts.groupBy("node").agg(F.sum("n_own").alias("n_own")),
        "node",
        "left",
    )
    max_exclusive = col("n_words") * (1 - similarity.threshold + _ROUNDING_TOLERANCE)
    return joined.filter(coalesce("n_own", lit(0)) <= max_exclusive).drop("n_own")


def _shard_tokens(
    similarity: Similarity, n_shards: int, texts: pa.RecordBatch
) -> Columns:
    """Shard tokens by hash, deduplicating within the slice so frequent tokens don't cause skew."""
    text_tokens = [similarity.tokens(words) for words in _decode_word_hashes(texts)]
    nodes = np.repeat(texts["node"].to_numpy(), list(map(len, text_tokens)))
    tokens, first_idx, counts = np.unique(
        np.concatenate(text_tokens), return_index=True, return_counts=True
    )
    shards = ((tokens >> 32) * np.uint64(n_shards) >> 32).astype(np.int64)
    offsets = np.append(find_run_starts(shards), len(tokens))
    list_arrays = (
        to_list_array(values, offsets) for values in (tokens, nodes[first_idx], counts)
    )
    return shards[offsets[:-1]], *list_arrays


def _count_exclusive_tokens(shard: pa.RecordBatch) -> Columns:
    tokens, nodes, counts = (
        column.flatten().to_numpy() for column in shard.columns[1:]
    )
    _, first_idx, slice_counts = np.unique(
        tokens, return_index=True, return_counts=True
    )
    return np.unique(
        nodes[first_idx[slice_counts * counts[first_idx] == 1]], return_counts=True
    )


def _link_tile(similarity: Similarity, tile: pa.RecordBatch) -> Columns:
    """Merge a tile's matching components into the lowest id and return (old id, new id) edges."""
    initial_labels = tile["component"].to_numpy()
    texts = _decode_word_hashes(tile)
    tokens = [similarity.tokens(words) for words in texts]
    sizes = np.array(list(map(len, tokens)))
    bounds = similarity.upper_bound(_count_common_tokens(tokens), sizes[:, None], sizes)
    is_candidate = bounds >= similarity.threshold - _ROUNDING_TOLERANCE
    left_idx, right_idx = np.nonzero(
        is_candidate & (initial_labels[:, None] < initial_labels)
    )
    order = np.argsort(-bounds[left_idx, right_idx], kind="stable")
    labels = initial_labels.tolist()
    for left, right in zip(
        left_idx[order].tolist(), right_idx[order].tolist(), strict=True
    ):
        if labels[left] != labels[right] and similarity.confirm(
            texts[left], texts[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = [low if label == high else label for label in labels]
    new_labels = np.array(labels)
    return (
        initial_labels[new_labels != initial_labels],
        new_labels[new_labels != initial_labels],
    )


def _decode_word_hashes(texts: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(words, np.uint32) for words in texts["words"].to_pylist()]


def _count_common_tokens(tokens: Sequence[np.ndarray]) -> np.ndarray:
    """Count the common tokens of each pair of texts using an incidence matrix of shared tokens."""
    _, token_ids, counts = np.unique(
        np.concatenate(tokens), return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[token_ids]
    n_shared = np.count_nonzero(counts > 1)
    rows = np.repeat(np.arange(len(tokens)), list(map(len, tokens)))[is_shared]
    columns = np.cumsum(counts > 1)[token_ids[is_shared]] - 1
    n_common = np.zeros((len(tokens), len(tokens)))
    chunk_width = _MATRIX_CELLS // len(tokens)
    for start in range(0, n_shared, chunk_width):
        in_chunk = (columns >= start) & (columns < start + chunk_width)
        incidence = np.zeros(
            (len(tokens), min(chunk_width, n_shared - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        n_common += incidence @ incidence.T
    return n_common
