"""Tests for learned partitioning and for nearest-neighbour search against a brute-force baseline."""

import numpy as np
import pytest

from docklake.llm.neighbours import TILE_VALUES_SETTING, NeighbourIndex
from docklake.llm.partition_router import (
    balanced_partition,
    l2_normalize,
    neighbour_graph,
)
from tests.builders import session_settings
from tests.comparison import collect_rows
from tests.llm.corpus import table

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_clustered_vectors(num_vectors, num_clusters=40):
    rng = np.random.default_rng(1)
    return rng.normal(size=(num_clusters, 16))[
        np.arange(num_vectors) % num_clusters
    ] + rng.normal(0, 0.3, (num_vectors, 16))


def brute_force_knn(vectors, query_ids, k):
    for query_id in query_ids:
        scores = sum(
            vectors[query_id, dim] * vectors[:, dim] for dim in range(vectors.shape[1])
        )
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], start=1)
        )


def test_partitions_are_balanced_with_low_edge_cut():
    points = l2_normalize(make_clustered_vectors(1200))
    node = np.repeat(np.arange(1200), 11)
    neighbour = neighbour_graph(points).ravel()
    labels = balanced_partition(
        points, np.append(node, neighbour), np.append(neighbour, node), 6
    )
    assert np.bincount(labels).tolist() == [200] * 6
    assert (labels[node] != labels[neighbour]).mean() < 0.15


def test_clustered_vectors_reach_target_recall_with_few_probes(spark):
    vectors = make_clustered_vectors(4000)
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    queries_df = vectors_df.filter("vec_id % 13 = 0")
    index = NeighbourIndex.build(vectors_df, partitions=32, sample_rows=2000)
    probes, recall = index.tune(queries_df, 10, sample_rows=100)
    assert index.sizes.sum() == 4000 and probes <= 8 and recall >= 0.95
    actual = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in collect_rows(
            index.search(queries_df, 10, probes)
        )
    }
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, 4000, 13), 10
        )
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_probing_all_partitions_is_exact_with_small_tiles_and_duplicate_vectors(spark):
    vectors = make_clustered_vectors(600) * np.random.default_rng(2).uniform(
        0.1, 3, (600, 1)
    )
    vectors[::3] = vectors[0]
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    with session_settings(spark, {TILE_VALUES_SETTING: 16 * 25}):
        neighbours_df = NeighbourIndex.build(vectors_df).search(
            vectors_df.filter("vec_id < 60"), 5, probes=64
        )
    assert sorted(collect_rows(neighbours_df)) == list(
        brute_force_knn(vectors, range(60), 5)
    )


def test_search_probes_extra_partitions_to_return_k_neighbours(spark):
    vectors_df = table(
        spark, enumerate(make_clustered_vectors(200).tolist()), VECTOR_SCHEMA
    )
    assert (
        NeighbourIndex.build(vectors_df)
        .search(vectors_df.filter("vec_id = 0"), 150, probes=1)
        .count()
        == 150
    )


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_handles_invalid_duplicate_and_short_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 2.0]),
        (11, [3.0]),
        (11, [3.0]),
        (12, [-1.0, 0.0]),
        (12, [-2.0, 5.0]),
        (None, [1.0, 1.0]),
    ]
    vectors_df = table(
        spark, [*enumerate(invalid_vectors), *valid_vector_rows], VECTOR_SCHEMA
    )
    neighbours_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <= 10"), 20, probes=1
    )
    assert sorted(collect_rows(neighbours_df)) == [(10, 1, 11, 3.0), (10, 2, 12, -1.0)]
