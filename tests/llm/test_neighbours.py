"""Tests for graph-based approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from lendwright.llm import neighbours, plans
from lendwright.llm.neighbours import GraphIndex
from lendwright.llm.proximity_graph import (
    NO_NODE,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from lendwright.sources.schemas import small_frame
from tests.llm.texts import with_clashing_columns


def make_vectors(spark, rows):
    return with_clashing_columns(
        small_frame(spark, rows, {"vec_id": "bigint", "embedding": "array<double>"})
    )


def l2_normalize(points: np.ndarray) -> np.ndarray:
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def compute_recall(results: list, points: np.ndarray, k: int) -> float:
    """Return recall@k and validate ranks and scores. IDs are row indices, and every 50th row is a query."""
    similarities = l2_normalize(points) @ l2_normalize(points).T
    hits = []
    np.fill_diagonal(similarities, -2)
    for query_id in range(0, len(points), 50):
        matches = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*matches))
        assert ranks == list(range(1, k + 1)) and scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[query_id, ids], abs=1e-14)
        hits += [
            expected_id in ids
            for expected_id in np.argsort(-similarities[query_id])[:k]
        ]
    return np.mean(hits)


def test_plan_finds_nearest_neighbours(spark, corpus_dir, corpus_sql):
    points = np.array(
        corpus_sql("select embedding from embeddings order by vec_id")[0].to_pylist()
    )
    assert (
        compute_recall(plans.nearest_embeddings(spark, corpus_dir).collect(), points, 5)
        >= 0.95
    )


def test_recall_across_shards_and_query_blocks_with_dense_cluster(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK_ROWS", 25)
    points = np.random.default_rng(0).normal(size=(3000, 32))
    points[::3] = points[0] + 0.01 * points[::3]
    vectors = make_vectors(spark, enumerate(points.tolist()))
    index = GraphIndex.build(vectors, shard_rows=600)
    queries = vectors.filter("vec_id % 50 = 0")
    recall = compute_recall(index.search(queries, 5).collect(), points, 5)
    assert index.nodes.count() == len(points) and index.shards == 5
    assert index.recall(queries, 5) == pytest.approx(recall) and recall >= 0.95


def test_handles_edge_case_vectors_and_ties(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(20, 9, -1)]
    edge_cases = [
        (None, [3.0, 4.0]),
        (30, [1.0, 0.0, 0.0]),
        (31, [-1e300, 0.0, 0.0]),
        (32, [5.0]),
    ]
    vectors = make_vectors(
        spark, [*enumerate(invalid), *duplicates, *duplicates, *edge_cases]
    )
    actual = {}
    for row in sorted(
        GraphIndex.build(vectors, shard_rows=16).search(vectors, 3).collect()
    ):
        actual.setdefault(row.query_id, []).append((row.vec_id, round(row.score, 12)))
    expected = {
        query_id: [(vec_id, 1.0) for vec_id in range(10, 21) if vec_id != query_id][:3]
        for query_id in range(10, 21)
    }
    assert actual == expected | {30: [(31, -1.0)], 31: [(30, -1.0)]}


def test_handles_empty_table(spark):
    index = GraphIndex.build(make_vectors(spark, []))
    assert index.search(make_vectors(spark, [(1, [1.0])]), 5).collect() == []
    assert index.recall(make_vectors(spark, []), 5) is None


@pytest.mark.parametrize("alpha, kept", [(1.0, [1, 3]), (1.2, [1, 3, 2])])
def test_pruning_prefers_diverse_edges_and_higher_alpha_keeps_more(alpha, kept):
    angles = np.array([0.0, 0.10, 0.65, -0.70, 0.11])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    [edges] = robust_prune(
        points,
        np.array([0]),
        np.array([[4, 3, 2, 1, NO_NODE]]),
        GraphSettings(4, alpha=alpha),
    )
    assert edges[edges != NO_NODE].tolist() == kept


def test_all_nodes_are_reachable_in_low_degree_graph():
    points = l2_normalize(np.random.default_rng(1).normal(size=(400, 16)))
    node_ids, _ = beam_search(
        points, build_graph(points, GraphSettings(degree=2)), points[:1], width=400
    )
    assert sorted(node_ids[0]) == list(range(400))
