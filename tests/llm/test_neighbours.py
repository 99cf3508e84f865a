import math

import numpy as np
import pytest

from closebell.llm import neighbours, queries, router
from closebell.llm.arrays import normalize_rows
from closebell.llm.neighbours import build_index, search
from tests.llm import corpus
from tests.llm.corpus import table
from tests.support import assert_same_rows, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(num_vectors: int, clusters: int = 16) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((clusters, 12))
    return centroids[np.arange(num_vectors) % clusters] + 0.3 * rng.standard_normal(
        (num_vectors, 12)
    )


def brute_force_neighbours(
    rows: list[tuple], query_modulus: int, k: int
) -> list[tuple]:
    """Return the exact top-k cosine neighbours of each row whose ID is a multiple of ``query_modulus``."""
    ids = [row[0] for row in rows]
    unit_vectors = normalize_rows(np.array([row[1] for row in rows], float))
    results = []
    for query_id, query in zip(ids, unit_vectors):
        if query_id % query_modulus == 0:
            distances = zip(-(unit_vectors * query).sum(axis=1), ids)
            candidates = [
                (distance, vec_id)
                for distance, vec_id in distances
                if vec_id != query_id
            ]
            nearest = enumerate(sorted(candidates)[:k], 1)
            results += [
                (query_id, rank, vec_id, -float(distance))
                for rank, (distance, vec_id) in nearest
            ]
    return results


def test_recall_and_scores_on_full_tables(spark, full_tables):
    rows = corpus.stored(full_tables, "embeddings", "vec_id", "embedding")
    all_neighbours = brute_force_neighbours(rows, 50, len(rows))
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in all_neighbours
    }
    result = queries.nearest_embeddings(spark, full_tables).collect()
    assert sorted(row[:2] for row in result) == sorted(
        row[:2] for row in brute_force_neighbours(rows, 50, 5)
    )
    ranks, scores = zip(*(ground_truth[row.query_id, row.vec_id] for row in result))
    assert [row.score for row in result] == pytest.approx(scores, abs=1e-14)
    assert np.mean(np.array(ranks) <= 5) >= 0.9


def test_clustered_vectors_reach_high_recall_with_few_probes(spark):
    rows = list(enumerate(make_clustered_vectors(4_000).tolist()))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, sample_rows=1_500)
    assert index.vectors.count() == len(rows)
    assert index.recall >= 0.97 and index.probes <= len(index.router.biases) / 4
    retrieved = set(
        collect_sorted_rows(
            search(index, vectors_df.filter("vec_id % 21 = 0")), "query_id", "vec_id"
        )
    )
    assert (
        np.mean(
            [
                (row[0], row[2]) in retrieved
                for row in brute_force_neighbours(rows, 21, 5)
            ]
        )
        >= 0.9
    )


def test_exhaustive_search_is_exact_with_duplicates_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LARGEST_BLOCK", 10)
    monkeypatch.setattr(neighbours, "QUERIES_PER_PRODUCT", 3)
    points = make_clustered_vectors(600).tolist()
    rows = [(n, points[n if n % 3 else 0]) for n in range(600)]
    invalid_vectors = [None, [], [0.0] * 12, [1.0] * 5]
    invalid_vectors += [[1.0] * 11 + [value] for value in (None, math.nan, math.inf)]
    extreme_rows = [
        (n, [x * 2.0**exponent for x in points[n]])
        for n, exponent in ((7, 900), (14, -900))
    ]
    input_rows = (
        [row for row in rows if row[0] not in (7, 14)] + extreme_rows + rows[20:90] * 7
    )
    input_rows += [
        (700 + 7 * n, vector) for n, vector in enumerate(invalid_vectors)
    ] + [(None, points[1])]
    vectors_df = corpus.with_colliding_columns(table(spark, input_rows, VECTOR_SCHEMA))
    index = build_index(vectors_df)
    exhaustive_index = index._replace(probes=len(index.router.biases))
    assert_same_rows(
        search(exhaustive_index, vectors_df.filter("vec_id % 7 = 0")),
        brute_force_neighbours(rows, 7, 5),
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    rows = list(enumerate(make_clustered_vectors(count).tolist()))
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    assert_same_rows(
        search(build_index(vectors_df), vectors_df),
        brute_force_neighbours(rows, 1, 5) if rows else [],
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    graph = router.build_knn_graph(
        normalize_rows(make_clustered_vectors(1_001, clusters=8))
    )
    partition_ids = router.partition_graph(graph, halvings=3)
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[graph] != partition_ids[:, None]) < 0.05
