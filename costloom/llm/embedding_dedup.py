"""Near-duplicate embedding detection using robust-pruned graphs over overlapping cluster shards.

1. Collapse identical vectors into one weighted node.
2. Recursively partition each label with k-means until every shard is small. A node's *home* is
   its nearest cell. It is also a *member* of the second nearest, so shards overlap, and a *query*
   in every cell whose boundary is close enough that the cell could contain a neighbour.
3. Build a graph over each shard's members, and merge each node's adjacency lists.
4. Search each shard, starting from the medoids and the query's own neighbours. Each pair is
   verified once, in the home shard of its smaller node, by double-precision cosine similarity.
   Tasks emit only link counts and one star graph per component, never all pairs of a large group.
5. Estimate recall by comparing a sample with all vectors by brute force. If recall is too low,
   increase the boundary margin and beam width and retry the search.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    explode,
    first,
    flatten,
    forall,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from costloom.llm import vector_graph
from costloom.llm.frames import Columns, map_groups, map_slices
from costloom.llm.linking import with_duplicate_classes
from costloom.llm.words import to_list_array, mix64, lengths_to_offsets
from costloom.operators.components import connected_components
from costloom.operators.joins import lookup_join
from costloom.sources.shared_folder import materialize

logger = logging.getLogger(__name__)

MAX_CELLS = 256
SAMPLE_PER_CELL = 32
MAX_WIDENINGS = 2

_ROLE_COLUMNS = ["is_home", "is_member", "is_query"]


@dataclass(frozen=True)
class GraphIndex:
    """Settings for sharding, graph construction, search and the recall audit.

    ``border`` is how far a query searches beyond its cell boundary, in standard deviations of the
    offset, along any one direction, of a neighbour at the similarity threshold. Centroids are
    fitted on about ``SAMPLE_PER_CELL`` vectors each, but every vector is indexed and queried.
    """

    shard_size: int = 1024
    degree: int = 16
    beam: int = 16
    border: float = 2.0
    audit_size: int = 1024
    min_recall: float = 0.95


@dataclass(frozen=True)
class EmbeddingClusters:
    """Result of embedding deduplication.

    ``rows`` has ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every input row.
    ``recall`` is the fraction of the audit sample's true links that were found (1 if it has none).
    """

    rows: DataFrame
    recall: float


def embedding_duplicates(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    index: GraphIndex = GraphIndex(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> EmbeddingClusters:
    """Link vectors of the same label and dimension with cosine similarity >= ``min_cosine``.

    A row is kept without links if its id or label is null, or if its vector is null, empty, all
    zeros, or contains a null or non-finite value. Identical vectors are linked, including those in
    duplicate rows. The smallest id in each connected component is kept. Empty input produces empty
    output, and other input columns are ignored.
    """
    if not 0 < min_cosine < 1 or index.shard_size < 8:
        raise ValueError(
            "min_cosine must lie between 0 and 1, and a shard hold at least 8 vectors"
        )
    is_float32 = embeddings.select(vector_col).dtypes[0][1] == "array<float>"
    vector = col(vector_col).cast("array<float>" if is_float32 else "array<double>")
    is_valid = (
        col(id_col).isNotNull()
        & col(label_col).isNotNull()
        & forall(vector, lambda value: F.abs(value) < math.inf)
        & exists(vector, lambda value: value != 0)
    )
    group_key = xxhash64(col(label_col), size(vector))
    df = embeddings.select(
        col(id_col).cast("long").alias("vec_id"),
        when(is_valid, xxhash64(group_key, vector)).alias("node"),
        group_key.alias("shard"),
        vector.alias("vector"),
    )
    nodes = materialize(
        df.filter(col("node").isNotNull())
        .groupBy("shard", "node")
        .agg(F.count("*").alias("weight"), first("vector").alias("vector"))
    )

    ground_truth = _brute_force_links(nodes, min_cosine, index.audit_size)
    for _ in range(MAX_WIDENINGS + 1):
        matches = _search_shards(
            _assign_shards(nodes, min_cosine, index), min_cosine, index
        )
        if (recall := _estimate_recall(matches, ground_truth)) >= index.min_recall:
            break
        logger.warning("found only %.3f of the audited links with %s", recall, index)
        index = replace(index, beam=2 * index.beam, border=2 * index.border + 1)

    df = materialize(df.select("vec_id", "node"))
    components = connected_components(matches, "node", "component")
    clustered = with_duplicate_classes(
        df.filter(col("node").isNotNull()), components, "vec_id"
    )
    links = matches.select("node", "n_links").union(
        nodes.select("node", col("weight") - 1)
    )
    links = materialize(_sum_links(links.filter("n_links > 0")))
    joined = lookup_join(
        clustered, links, ["node"], sample_from=df, spread_by=["vec_id"]
    )
    result = (
        joined.select("vec_id", coalesce("n_links", lit(0)), "class_id")
        .union(df.filter(col("node").isNull()).select("vec_id", lit(0), "vec_id"))
        .toDF("vec_id", "n_links", "component_id")
    )
    is_kept = col("vec_id").eqNullSafe(col("component_id"))
    return EmbeddingClusters(result.withColumn("kept", is_kept), recall)


def _assign_shards(nodes: DataFrame, min_cosine: float, index: GraphIndex) -> DataFrame:
    """Return one row per (node, shard) assignment, with the node's role flags in that shard."""
    df, leaf_dfs = nodes.withColumns(dict.fromkeys(_ROLE_COLUMNS, lit(True))), []
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    n_cells = least(ceil(col("n_members") * 4 / index.shard_size), lit(MAX_CELLS))
    for level in count():
        sizes = _compute_shard_sizes(df, 4 * index.shard_size)
        oversized = materialize(sizes.filter(col("n_members") > index.shard_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, leaf_dfs, df)
        oversized = oversized.withColumn("n_cells", n_cells)
        leaf_dfs.append(_with_shard_sizes(df, oversized, "left_anti"))
        df = _with_shard_sizes(df, oversized, "inner")

        bucket = pmod(xxhash64("node", lit(level)), col("n_members"))
        sample = df.filter(
            col("is_member") & (bucket < col("n_cells") * SAMPLE_PER_CELL)
        )
        centroids_schema = "shard long, n_blocks long, centres array<double>"
        centroids = map_groups(sample, ["shard"], _fit_centroids, centroids_schema)
        blocks = df.withColumn("block", _block_index()).unionByName(
            centroids.withColumn("block", _explode_blocks()), allowMissingColumns=True
        )
        route = partial(_route_to_cells, min_cosine, index.border, level)
        df = materialize(map_groups(blocks, ["shard", "block"], route, schema))


def _search_shards(
    sharded: DataFrame, min_cosine: float, index: GraphIndex
) -> DataFrame:
    """Return rows of ``node``, a partial ``n_links`` count and a node in the same ``component``."""
    schema = "node long, neighbours array<long>"
    adjacency = map_groups(
        sharded.filter("is_member"),
        ["shard"],
        partial(_build_shard_graph, index),
        schema,
    )
    merged = array_sort(array_distinct(flatten(collect_list("neighbours"))))
    neighbours = adjacency.groupBy("node").agg(merged.alias("neighbours"))

    sizes = materialize(
        _compute_shard_sizes(sharded, index.shard_size).filter("n_homes > 0")
    )
    df = materialize(
        _with_shard_sizes(sharded, sizes, "inner").join(neighbours, "node")
    )
    members = df.filter("is_member").withColumn("block", _explode_blocks())
    queries = df.filter("is_query").withColumn("block", _block_index())
    blocks = queries.unionByName(members.withColumn("is_query", lit(False)))
    search = partial(_search_block, min_cosine, index.beam)
    schema = "node long, n_links long, component long"
    return materialize(map_groups(blocks, ["shard", "block"], search, schema))


def _brute_force_links(
    nodes: DataFrame, min_cosine: float, audit_size: int
) -> DataFrame:
    """Compute exact ``n_links`` to other nodes for up to ``audit_size`` nodes, sampled by hash."""
    sample = nodes.orderBy("node").limit(audit_size).toArrow()

    def count_links(batch: pa.RecordBatch) -> Columns:
        n_links = np.zeros(sample.num_rows, np.int64)
        for shard in np.intersect1d(sample["shard"], batch["shard"]):
            in_shard = sample["shard"].to_numpy() == shard
            queries = sample.filter(in_shard)
            targets = batch.filter(pc.equal(batch["shard"], shard))
            is_link = (
                _normalize_vectors(queries) @ _normalize_vectors(targets).T
                >= min_cosine
            )
            is_link &= queries["node"].to_numpy()[:, None] != targets["node"].to_numpy()
            n_links[in_shard] = is_link @ targets["weight"].to_numpy()
        return sample["node"].to_numpy()[n_links > 0], n_links[n_links > 0]

    schema = "node long, n_links long"
    counts = map_slices(
        nodes, count_links, schema, sized_by="vector", slice_bytes=256 * 1024
    )
    return materialize(_sum_links(counts))


def _sum_links(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.sum("n_links").alias("n_links"))


def _estimate_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    if not (n_true := ground_truth.select(F.sum("n_links")).first()[0]):
        return 1.0
    sample_matches = matches.join(broadcast(ground_truth), "node", "left_semi")
    return (sample_matches.select(F.sum("n_links")).first()[0] or 0) / n_true


def _compute_shard_sizes(df: DataFrame, rows_per_block: int) -> DataFrame:
    return df.groupBy("shard").agg(
        F.count("*").alias("count"),
        count_if("is_home").alias("n_homes"),
        count_if("is_member").alias("n_members"),
        ceil(F.count("*") / rows_per_block).alias("n_blocks"),
    )


def _with_shard_sizes(df: DataFrame, sizes: DataFrame, how: str) -> DataFrame:
    return lookup_join(df, sizes, ["shard"], how, key_counts=sizes, spread_by=["node"])


def _block_index() -> Column:
    return pmod(xxhash64("shard", "node"), col("n_blocks"))


def _explode_blocks() -> Column:
    return explode(sequence(lit(0), col("n_blocks") - 1))


def _normalize_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """L2-normalise the vectors in double precision, rescaling first so squaring cannot overflow."""
    vectors = (
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _fit_centroids(sample: pa.RecordBatch) -> Columns:
    centroids = vector_graph.k_means(
        _normalize_vectors(sample.sort_by("node")), sample["n_cells"][0].as_py()
    )
    return sample["shard"][:1], sample["n_blocks"][:1], [centroids.ravel()]


def _route_to_cells(
    min_cosine: float, border: float, level: int, block: pa.RecordBatch
) -> Columns:
    """Assign a shard's rows to its k-means cells."""
    rows = block.filter(block["centres"].is_null())
    if not rows.num_rows:
        return [[]] * (4 + len(_ROLE_COLUMNS))
    vectors = _normalize_vectors(rows)
    centroids = block["centres"].flatten().to_numpy().reshape(-1, vectors.shape[1])
    cell_ids = mix64(
        mix64(rows["shard"].to_numpy()[:1]) + np.arange(len(centroids), dtype=np.uint64)
    )
    # Add jitter that grows with the level, so even vectors with identical directions get split.
    jitter_scale = 1e-7 * 4**level
    jitter = (
        mix64(rows["node"].to_numpy().view(np.uint64)[:, None] ^ cell_ids) / 2.0**64
    )
    scores = vectors @ centroids.T + jitter_scale * jitter
    nearest, second_nearest = np.argsort(-scores, axis=1)[:, :2].T

    margin = math.sqrt(2 - 2 * min_cosine) * min(
        border / math.sqrt(vectors.shape[1]), 1
    )
    centroid_dists = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))[nearest]
    is_near = (
        scores.max(axis=1, keepdims=True) - scores
        <= margin * centroid_dists + 2 * jitter_scale
    )
    was_home, was_member, was_query = (
        np.array(rows[role])[:, None] for role in _ROLE_COLUMNS
    )
    is_nearest = np.arange(len(cell_ids)) == nearest[:, None]
    is_replica = was_home & (np.arange(len(cell_ids)) == second_nearest[:, None])
    is_member = was_member & is_nearest | is_replica
    is_query = was_query & is_near | is_replica
    roles = was_home & is_nearest, is_member, is_query
    row_idx, cell_idx = np.nonzero(is_member | is_query)
    payload = rows.select(["node", "weight", "vector"]).take(row_idx).columns
    return (
        cell_ids.view(np.int64)[cell_idx],
        *payload,
        *(role[row_idx, cell_idx] for role in roles),
    )


def _build_shard_graph(index: GraphIndex, members: pa.RecordBatch) -> Columns:
    members = members.sort_by("node")
    graph = vector_graph.build_graph(
        _normalize_vectors(members).astype(np.float32), index.degree, index.beam
    )
    nodes = members["node"].to_numpy()
    is_edge = graph != vector_graph.NO_NODE
    return nodes, to_list_array(
        nodes[graph[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
    )


def _build_local_graph(batch: pa.RecordBatch, members: np.ndarray) -> np.ndarray:
    """Map each row's node and neighbours to indices in sorted ``members``, dropping non-members."""
    sources = np.append(
        np.arange(len(batch)), batch["neighbours"].value_parent_indices()
    )
    nodes = np.append(batch["node"], batch["neighbours"].flatten())
    indices = members.searchsorted(nodes)
    is_member = members.take(indices, mode="clip") == nodes
    max_degree = np.bincount(sources[is_member]).max(initial=1)
    return vector_graph.build_adjacency(
        sources[is_member], indices[is_member], len(batch), max_degree
    )


def _search_block(min_cosine: float, beam: int, block: pa.RecordBatch) -> Columns:
    members = block.filter(pc.invert(block["is_query"])).sort_by("node")
    queries = block.filter(block["is_query"])
    if not queries.num_rows:
        return [], [], []
    member_nodes = members["node"].to_numpy()
    query_nodes = queries["node"].to_numpy()
    member_vectors = _normalize_vectors(members)
    query_vectors = _normalize_vectors(queries)
    member_vectors_f32 = member_vectors.astype(np.float32)
    medoids = np.tile(
        vector_graph.find_medoids(member_vectors_f32), (len(query_vectors), 1)
    )
    is_candidate = vector_graph.range_search(
        member_vectors_f32,
        _build_local_graph(members, member_nodes),
        query_vectors.astype(np.float32),
        np.hstack([medoids, _build_local_graph(queries, member_nodes)]),
        beam,
        # Relax the threshold to allow for rounding error and to traverse nodes just out of range.
        min_cosine - 0.2 * (1 - min_cosine) - 1e-5,
    )
    is_candidate &= np.array(members["is_home"]) & (query_nodes[:, None] > member_nodes)
    query_idx, member_idx = np.nonzero(is_candidate)
    is_link = (
        vector_graph.paired_cosines(
            query_vectors, query_idx, member_vectors, member_idx
        )
        >= min_cosine
    )
    query_idx = query_idx[is_link]
    member_idx = member_idx[is_link]

    nodes, inverse = np.unique(
        np.append(query_nodes, member_nodes), return_inverse=True
    )
    endpoints = inverse[query_idx], inverse[len(query_nodes) + member_idx]
    weights = (
        members["weight"].to_numpy()[member_idx],
        queries["weight"].to_numpy()[query_idx],
    )
    n_links = np.bincount(
        np.append(*endpoints), np.append(*weights), len(nodes)
    ).astype(np.int64)
    components = nodes[_label_components(*endpoints, len(nodes))]
    return nodes[n_links > 0], n_links[n_links > 0], components[n_links > 0]


def _label_components(
    sources: np.ndarray, targets: np.ndarray, n_nodes: int
) -> np.ndarray:
    labels = np.arange(n_nodes)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        np.minimum.at(labels, targets, labels[sources])
        labels = labels[labels]
    return labels
