from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from costloom.llm import vector_graph
from costloom.llm.embedding_dedup import GraphIndex, embedding_duplicates
from tests.llm.support import naive_connected_components, with_conflicting_columns
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_test_vectors() -> np.ndarray:
    """Build random vectors, neighbours on both sides of the threshold, a dense cluster and duplicates."""
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(700, 32)))
    neighbours = base_vectors[:300] + rng.normal(size=(300, 32)) * rng.uniform(
        0, 0.045, (300, 1)
    )
    cluster = base_vectors[-1] + rng.normal(size=(250, 32)) * 0.022
    return np.concatenate(
        [base_vectors, neighbours, cluster, np.tile(cluster[0], (50, 1))]
    )


def make_embeddings_df(spark, vectors: np.ndarray):
    columns = {"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}
    return spark.createDataFrame(pa.table(columns | {"label": ["one"] * len(vectors)}))


def test_robust_prune_drops_edge_covered_by_closer_neighbour():
    angles = np.array([0, 0.1, 0.2, -0.5])
    vectors = np.column_stack([np.cos(angles), np.sin(angles)])
    graph = vector_graph.robust_prune(vectors, np.tile(np.arange(4), (4, 1)), 1.2, 3)
    assert graph[0].tolist() == [1, 3, vector_graph.NO_NODE]


def test_multilevel_sharding_approximates_brute_force_links(large):
    vectors = make_test_vectors()
    adjacency = l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.98
    expected_links = adjacency.sum(axis=1) - 1
    vec_ids = range(len(vectors))
    expected_components = naive_connected_components(
        dict(enumerate(vec_ids)), lambda a, b: adjacency[a, b]
    )

    result = embedding_duplicates(
        make_embeddings_df(large, vectors), index=GraphIndex(shard_size=64)
    )
    _, links, components, is_kept = np.array(sorted(collect_rows(result.rows))).T
    assert (links <= expected_links).all()
    assert min(result.recall, links.sum() / expected_links.sum()) >= 0.97
    assert links[expected_links == 1].mean() >= 0.97
    assert (components == list(expected_components.values())).mean() >= 0.99
    assert (is_kept == (components == vec_ids)).all()


def test_low_audited_recall_widens_search(spark, caplog):
    narrow_index = GraphIndex(shard_size=128, border=0)
    result = embedding_duplicates(
        make_embeddings_df(spark, make_test_vectors()[1000:]), index=narrow_index
    )
    assert "audited links" in caplog.text
    assert result.recall >= narrow_index.min_recall


def test_sharding_handles_collinear_vectors(spark):
    vectors = np.outer(np.arange(1, 61), [1.0, 2.0, 4.0])
    result = embedding_duplicates(
        make_embeddings_df(spark, vectors), index=GraphIndex(shard_size=32)
    )
    assert_rows_equal(
        result.rows.select("n_links", "component_id").distinct(), [(59, 0)]
    )


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ] * 2
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [(30, [1.0, 1.0], None), (31, [1.0, 1.0], None), (32, [1.0, 1.0], 2)]
    rows += [(33, [1.0, 1.0, 0.0], 1), (None, [1.0, 1.0], 1)]
    linked_rows = [(1, [1.0, 1.0], 1), (1, [1.0, 1.0], 1), (2, [1e200, 1e200], 1)]
    result = embedding_duplicates(
        with_conflicting_columns(spark.createDataFrame(rows + linked_rows, SCHEMA))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    assert_rows_equal(
        result.rows, [*singletons, (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    result = embedding_duplicates(spark.createDataFrame([], SCHEMA))
    assert (collect_rows(result.rows), result.recall) == ([], pytest.approx(1))
