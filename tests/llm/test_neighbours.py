import numpy as np
import pytest

from tallyhouse.llm import neighbours, queries
from tallyhouse.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    find_nearest_centroids,
    l2_normalize,
)
from tallyhouse.sources.scratch import create_small_df
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, sql_rows

INVALID_VECTORS = [
    None,
    [],
    [0, 0],
    [1, None],
    [1, float("nan")],
    [1, float("inf")],
    [1, 2, 3],
]


def create_vectors_df(spark, rows):
    return with_clashing_columns(
        create_small_df(spark, rows, "vec_id long, embedding array<double>")
    )


def reference_neighbours(points, query_ids, k):
    for query_id in query_ids:
        scores = (l2_normalize(points) * l2_normalize(points[query_id])).sum(axis=1)
        scores[query_id] = -np.inf
        for rank, vec_id in enumerate(np.argsort(-scores, kind="stable")[:k], start=1):
            yield query_id, rank, int(vec_id), float(scores[vec_id])


def recall(actual, expected):
    expected_pairs = {(query_id, vec_id) for query_id, _, vec_id, _ in expected}
    return len(expected_pairs & {(row.query_id, row.vec_id) for row in actual}) / len(
        expected_pairs
    )


@pytest.fixture(scope="module")
def points():
    """Random points in clusters with heavily skewed sizes."""
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 12))
    return centres[rng.zipf(1.5, 4000) % 30] + rng.normal(scale=0.4, size=(4000, 12))


def test_clusters_are_balanced_and_graph_finds_nearest_centroids(points):
    centroids = fit_balanced_centroids(l2_normalize(points), 200)
    nearest_ids = find_nearest_centroids(l2_normalize(points), centroids, 3)[0]
    assert np.bincount(nearest_ids[:, 0]).max() < 2.5 * len(points) / 200
    graph = CentroidGraph(centroids)
    assert (
        np.mean(
            [graph.search(point, 1, 3) for point in l2_normalize(points)] == nearest_ids
        )
        > 0.99
    )
    assert len(graph.search(l2_normalize(points[0]), 1e9, 1)) == len(centroids)


def test_tuned_search_has_high_recall_and_probes_few_posting_lists(spark, points):
    vectors_df = create_vectors_df(spark, enumerate(points))
    index = neighbours.build_index(vectors_df, list_size=40, sample_size=2000)
    assert index.homes.sum() == len(points) < index.sizes.sum()
    pruning_ratio = neighbours.tune_pruning_ratio(index, vectors_df, 5)
    actual = neighbours.search(
        index, vectors_df.filter("vec_id % 20 = 0"), 5, pruning_ratio
    ).collect()
    assert (
        recall(actual, reference_neighbours(points, range(0, len(points), 20), 5))
        > 0.95
    )
    probe_counts = [
        len(index.graph.search(point, pruning_ratio, 1))
        for point in l2_normalize(points[::20])
    ]
    assert np.mean(probe_counts) < len(index.sizes) / 3


def test_duplicate_vectors_across_blocks_break_ties_by_lowest_id(
    scattered, points, monkeypatch
):
    monkeypatch.setattr(neighbours, "_POSTINGS_PER_BLOCK", 40)
    monkeypatch.setattr(neighbours, "_QUERIES_PER_BLOCK", 20)
    points = points[:450].copy()
    points[::3] = points[0]
    vectors_df = create_vectors_df(scattered, enumerate(points))
    result_df = neighbours.search(
        neighbours.build_index(vectors_df), vectors_df.filter("vec_id < 50"), 5, 1e9
    )
    assert_same_rows(result_df.collect(), reference_neighbours(points, range(50), 5))


def test_search_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(0, [3, 0]), (0, [3, 0]), (1, [0, 2]), (1, [1, 1]), (2, [-5, 0])]
    vectors_df = create_vectors_df(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(INVALID_VECTORS, start=10)]
    )
    index = neighbours.build_index(vectors_df)
    actual = neighbours.search(
        index, vectors_df, 5, neighbours.tune_pruning_ratio(index, vectors_df, 5)
    ).collect()
    expected = [
        (0, 1, 1, 0.5**0.5),
        (0, 2, 2, -1.0),
        (1, 1, 0, 0.5**0.5),
        (1, 2, 2, 0.0),
    ]
    assert_same_rows(actual, [*expected, (2, 1, 1, 0.0), (2, 2, 0, -1.0)])


def test_empty_index_returns_no_neighbours(spark):
    index = neighbours.build_index(create_vectors_df(spark, []))
    query_df = create_vectors_df(spark, [(1, [1])])
    assert neighbours.search(
        index, query_df, 5, neighbours.tune_pruning_ratio(index, query_df, 5)
    ).isEmpty()


def test_report_recall_is_at_least_90_percent(spark, sample_dir):
    rows = sql_rows("SELECT embedding FROM embeddings ORDER BY vec_id", sample_dir)
    points = np.array([embedding for (embedding,) in rows])
    expected = list(reference_neighbours(points, range(0, len(points), 50), 5))
    actual = queries.nearest_embeddings(spark, sample_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
