"""Tests for embedding deduplication and nearest-neighbour search against brute-force cosine similarity."""

import math

import numpy as np
import pytest

from rankloom.llm import neighbours
from rankloom.llm.arrays import lengths_to_offsets
from rankloom.llm.embedding_duplicates import find_embedding_duplicates
from rankloom.llm.neighbours import PermutationIndex, build_index, footrule_distances
from tests.helpers import collect_sorted
from tests.llm.corpora import components_of, make_vector_table


def make_invalid_vectors(dimension):
    ones = [1.0] * (dimension - 1)
    return [
        None,
        [],
        ones,
        [0.0] * dimension,
        [None, *ones],
        [math.nan, *ones],
        [-math.inf, *ones],
    ] * 2


def cosine_similarity_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T).round(13) - 3 * np.eye(len(vectors))


@pytest.mark.parametrize(
    ("dimension", "block_size", "threshold"), [(20, 8, 0.9), (4, 2, 0.99)]
)
def test_duplicate_counts_and_components_match_brute_force(
    spark, dimension, block_size, threshold
):
    rng = np.random.default_rng(dimension)
    base_vectors = rng.standard_normal((200, dimension))
    near_threshold = base_vectors[:100] + 0.48 * rng.standard_normal((100, dimension))
    dense_cluster = base_vectors[0] + 0.01 * rng.standard_normal((150, dimension))
    duplicates = [
        dense_cluster[:5],
        dense_cluster[:5],
        3 * base_vectors[150:155],
        base_vectors[160:162],
    ]
    vectors = np.vstack([base_vectors, near_threshold, dense_cluster, *duplicates])
    with_extreme_norms = [*vectors[:-2], vectors[-2] * 1e300, vectors[-1] * 1e-300]

    adjacency = cosine_similarity_matrix(vectors) >= threshold
    count = len(vectors) + len(make_invalid_vectors(dimension))
    labels = components_of(count, zip(*np.nonzero(adjacency)))
    degrees = np.bincount(np.nonzero(adjacency)[0], minlength=count)
    df = make_vector_table(spark, with_extreme_norms + make_invalid_vectors(dimension))
    actual = find_embedding_duplicates(df, threshold, block_size, page_rows=50)
    assert collect_sorted(actual) == [
        (i, degrees[i], labels[i], i == labels[i]) for i in range(count)
    ]


@pytest.mark.parametrize("vectors", [[], [None, [0.0]]])
def test_handles_tables_without_valid_vectors(spark, vectors):
    df = make_vector_table(spark, vectors, "float")
    assert collect_sorted(find_embedding_duplicates(df)) == [
        (i, 0, i, True) for i in range(len(vectors))
    ]
    assert collect_sorted(build_index(df).search(df)) == []


def test_inverted_index_footrule_distances_match_brute_force():
    rng = np.random.default_rng(0)
    query, *prefixes = (rng.permutation(12)[:5] for _ in range(40))
    pivot_ids = np.concatenate(prefixes)

    def get_pivot_ranks(prefix):
        return np.array(
            [
                prefix.tolist().index(pivot) if pivot in prefix else 5
                for pivot in range(12)
            ]
        )

    offsets = lengths_to_offsets(np.bincount(pivot_ids, minlength=12))
    postings = np.argsort(pivot_ids, kind="stable")
    (actual,) = footrule_distances(query[None], offsets, postings)
    assert actual.tolist() == [
        np.abs(get_pivot_ranks(query) - get_pivot_ranks(prefix)).sum()
        for prefix in prefixes
    ]


def test_search_reaches_90_percent_recall_on_unclustered_data(spark):
    vectors = np.random.default_rng(1).standard_normal((5000, 64))
    df = make_vector_table(spark, [*vectors, *make_invalid_vectors(64)])
    cosines = cosine_similarity_matrix(vectors)
    index = build_index(df)
    queries = df.filter("vec_id % 50 = 0")
    rows = collect_sorted(index.search(queries))

    assert [row[:2] for row in rows] == [
        (query, rank) for query in range(0, 5000, 50) for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(cosines[query, neighbour], abs=1e-12)
        for query, _, neighbour, score in rows
    )
    recall = np.mean(
        [
            neighbour in np.argsort(-cosines[query])[:5]
            for query, _, neighbour, _ in rows
        ]
    )
    assert 0.9 <= recall == pytest.approx(index.recall(queries))


def test_search_finds_true_neighbours_among_near_duplicates(spark):
    vectors = np.random.default_rng(2).standard_normal((3000, 32))
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    df = make_vector_table(spark, vectors)
    cosines = cosine_similarity_matrix(vectors)
    rows = collect_sorted(
        build_index(df).search(df.filter("vec_id % 150 = 0")),
        "query_id",
        "rank",
        "vec_id",
    )
    assert (
        np.mean(
            [
                neighbour == np.argsort(-cosines[query])[rank - 1]
                for query, rank, neighbour in rows
            ]
        )
        >= 0.95
    )


def test_search_breaks_ties_by_smaller_id_and_returns_all_candidates_when_fewer_than_k(
    spark,
):
    df = make_vector_table(
        spark,
        [[1.0, 0.0], [0.0, 1.0], [2.0, 0.0], [1.0, 0.0], [-1.0, 0.0], None],
        "float",
    )
    actual = build_index(df).search(df.filter("vec_id IN (3, 5)"))
    assert collect_sorted(actual) == [
        (3, 1, 0, 1.0),
        (3, 2, 2, 1.0),
        (3, 3, 1, 0.0),
        (3, 4, 4, -1.0),
    ]


def test_index_splits_dense_clusters_and_routes_queries_to_few_shards(
    spark, monkeypatch
):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((80, 32))[
        rng.integers(80, size=6000)
    ] + 0.4 * rng.standard_normal((6000, 32))
    vectors[1::3] = vectors[1] + 0.01 * vectors[1::3]
    df = make_vector_table(spark, vectors)
    cosines = cosine_similarity_matrix(vectors)
    index = build_index(df, max_pivots=300, prefix=32, shard_rows=100)
    shard_sizes = [
        size for (size,) in collect_sorted(index.shards.selectExpr("size(ids)"))
    ]
    assert sum(shard_sizes) == len(vectors) and max(shard_sizes) < 150

    route_counts = []
    original_route = PermutationIndex._route

    def route_spy(*args):
        routed_df = original_route(*args)
        route_counts.append(routed_df.count())
        return routed_df

    monkeypatch.setattr(PermutationIndex, "_route", route_spy)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 20)
    rows = collect_sorted(
        index.search(df.filter("vec_id % 15 = 0"), max_trial_queries=100),
        "query_id",
        "vec_id",
    )
    assert len(rows) == 400 * 5 and route_counts[-1] < 400 * len(shard_sizes) / 4
    assert (
        np.mean(
            [neighbour in np.argsort(-cosines[query])[:5] for query, neighbour in rows]
        )
        >= 0.95
    )


@pytest.mark.parametrize("count", [0, 300])
def test_reloaded_index_returns_same_results(spark, tmp_path, count):
    df = make_vector_table(
        spark, np.random.default_rng(4).standard_normal((count, 8)), "float"
    )
    index = build_index(df, max_pivots=40, shard_rows=50)
    index.save(str(tmp_path))
    rows = collect_sorted(PermutationIndex.load(spark, str(tmp_path)).search(df))
    assert len(rows) == 5 * count and rows == collect_sorted(index.search(df))
