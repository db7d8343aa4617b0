"""Test nearest-neighbour search and embedding deduplication against brute-force NumPy results."""

import numpy as np
import pytest

from standledger.llm import queries
from standledger.llm.embedding_duplicates import (
    HyperplaneBands,
    Quantiser,
    embedding_duplicates,
)
from standledger.llm.multiprobe import HashTables, tune_hash_tables
from standledger.llm.neighbours import (
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from standledger.llm.vectors import Extent, l2_normalise
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.sample import frame

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def table(spark, vectors, labels=None, ids=None):
    rows = zip(ids or range(len(vectors)), vectors, labels or [0] * len(vectors))
    df = frame(spark, "vec_id bigint, embedding array<double>, label int", list(rows))
    return corpus.with_conflicting_columns(df.coalesce(3))


def make_clustered_vectors(num_rows, num_clusters, noise, dimension=24):
    rng = np.random.default_rng(num_rows)
    centres = rng.normal(size=(num_clusters, dimension))
    cluster_ids = np.where(
        np.arange(num_rows) % 3 == 0, 0, rng.integers(num_clusters, size=num_rows)
    )
    return centres[cluster_ids] + noise * rng.normal(size=(num_rows, dimension))


def true_neighbours(matrix, k):
    for query_id in range(0, len(matrix), 20):
        scores = (matrix * matrix[query_id]).cumsum(axis=1)[:, -1]
        ranked = [row for row in np.argsort(-scores, stable=True) if row != query_id]
        yield from (
            (query_id, rank, row, scores[row]) for rank, row in enumerate(ranked[:k], 1)
        )


def test_neighbours_meet_recall_target_with_unequal_norms_and_skewed_bucket(spark):
    matrix = make_clustered_vectors(3000, 40, 0.4) * np.random.default_rng(1).uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = matrix[0]
    vectors_df = table(spark, matrix.tolist())
    query_df = vectors_df.where("vec_id % 20 = 0")
    expected = list(true_neighbours(matrix, 10))
    exact_df = find_exact_neighbours(vectors_df, query_df, 10)
    assert sorted(collect_rows(exact_df)) == expected

    approx_df = find_nearest_neighbours(vectors_df, query_df, 10, block_rows=128)
    assert measure_recall(approx_df, exact_df) >= 0.93
    rows = sorted(collect_rows(approx_df))
    assert [row[:2] for row in rows] == [row[:2] for row in expected]
    assert rows == sorted(rows, key=lambda row: (row[0], -row[3], row[2]))
    assert [row[3] for row in rows] == pytest.approx(
        [matrix[q] @ matrix[v] for q, _, v, _ in rows]
    )


def test_returns_all_valid_candidates_when_fewer_than_k(spark):
    vectors = [
        [1.0, 0.0],
        [2.0],
        [2.0, 5.0],
        [-9.0, 1.0],
        [-9.0, 1.0],
        [7.0],
        *INVALID_VECTORS,
    ]
    vectors_df = table(spark, vectors, ids=[0, 2, 1, 3, 3, None, *range(20, 140, 20)])
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 20
    )
    assert_same_rows(neighbours_df, [(0, 1, 1, 2), (0, 2, 2, 2), (0, 3, 3, -9)])


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [])
    assert find_nearest_neighbours(empty_df, empty_df, 5).isEmpty()
    assert embedding_duplicates(empty_df).isEmpty()


def test_neighbour_query_meets_recall_target(spark, medium_project):
    vectors_df = queries.read_table(spark, medium_project, "embeddings")
    exact_df = find_exact_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), 20
    )
    assert (
        measure_recall(queries.embedding_neighbours(spark, medium_project), exact_df)
        >= 0.95
    )


def test_earlier_probes_have_higher_hit_rates():
    rng = np.random.default_rng(0)
    points = l2_normalise(rng.normal(size=(4000, 16)))
    neighbours = l2_normalise(points + 0.1 * rng.normal(size=points.shape))
    index = HashTables(
        Extent(4000, 16, 1.0), tables=2, functions=8, width=1.2, probes=32
    )
    sequence = index.probe_sequence(points)
    assert all(len(set(probes)) == 32 for probes in sequence[:50, 0])
    hit_rate_sums = np.add.reduceat(
        (sequence == index.buckets(neighbours)).mean(axis=(0, 1)), [0, 1, 2, 4, 8, 16]
    )
    assert (np.diff(hit_rate_sums / [1, 1, 2, 4, 8, 16]) < 0).all()


def test_tuning_uses_more_hash_functions_for_larger_tables():
    rng = np.random.default_rng(0)
    points = l2_normalise(rng.normal(size=(1000, 32)))
    neighbours = l2_normalise(points[:60] + 0.05 * rng.normal(size=(60, 32)))
    small_index, large_index = (
        tune_hash_tables(
            Extent(n, 32, 1.0), 8, 0.9, points[:60], neighbours, points[60:]
        )
        for n in (1e3, 1e9)
    )
    assert 0 < small_index.functions < large_index.functions


def expected_groups(matrix, labels):
    unit_vectors = l2_normalise(matrix)
    labels = np.array(labels, float)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    roots = corpus.components(
        range(len(unit_vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (row, int(adjacency[row].sum()), root, row == root)
        for row, root in roots.items()
    ]


@pytest.mark.parametrize(
    "row_cost", [2000, 1], ids=["one band", "many bands, no broadcasts"]
)
def test_duplicate_counts_and_groups_match_brute_force(spark, monkeypatch, row_cost):
    if row_cost == 1:
        monkeypatch.setattr("standledger.llm.frames.BROADCAST_BYTES", 0)
        monkeypatch.setattr("standledger.llm.frames.ROWS_PER_SALT", 50)
    matrix = make_clustered_vectors(1500, 150, 0.14)
    matrix[1::10] = matrix[1]
    labels = [None if row % 50 == 7 else int(row % 7 == 0) for row in range(1500)]
    bands = HyperplaneBands(0.98, row_cost=row_cost)
    assert (bands.shape(1000)[0] > 1) == (row_cost == 1)
    vectors_df = table(spark, matrix.tolist(), labels)
    groups_df = embedding_duplicates(
        vectors_df, within="label", block_rows=200, bands=bands
    )
    assert_same_rows(groups_df, expected_groups(matrix, labels))


def test_invalid_vectors_stay_unmatched_and_duplicates_are_grouped(spark):
    vectors = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1e200, 0.0],
        [3.0],
        [0.0, 1.0],
        [0.0, 1.0],
        [3.0],
    ]
    groups_df = embedding_duplicates(table(spark, vectors, ids=[*range(15), 14, None]))
    singletons = [(row, 0, row, True) for row in [*range(12), None]]
    assert_same_rows(
        groups_df,
        [*singletons, (12, 1, 12, True), (13, 1, 12, False), *[(14, 1, 14, True)] * 2],
    )


def test_quantiser_estimates_are_unbiased_and_bounds_prune_dissimilar_pairs():
    unit_vectors = l2_normalise(make_clustered_vectors(60, 20, 0.1, dimension=64))
    cosines = unit_vectors @ unit_vectors.T
    estimates = []
    for seed in range(200):
        quantiser = Quantiser(64, seed=seed)
        codes, factors = quantiser.encode(unit_vectors)
        estimates.append(quantiser.estimate(codes, factors, unit_vectors))
        is_candidate = estimates[-1] >= 0.98 - quantiser.margin(factors, 0.98)[:, None]
        assert (
            is_candidate[cosines >= 0.98].all()
            and not is_candidate[cosines < 0.3].any()
        )
    assert np.abs(np.mean(estimates, axis=0) - cosines).max() < 0.035
