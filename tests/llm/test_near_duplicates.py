"""Test the chosen-path similarity join against a brute-force pairwise comparison."""

from importlib import import_module
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from standledger.llm import chosen_path, queries
from standledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from standledger.llm.shingles import (
    compute_minhashes,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, mutate_text, prose


def shingles(text, width):
    words = corpus.split_words(text)
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_duplicate_groups(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if left and 180 * len(left & right) >= 80 * (len(left) + len(right))
    ]
    roots = corpus.components(range(len(texts)), edges)
    return [(n, len(shingle_sets[n]), root, root == n) for n, root in roots.items()]


@pytest.mark.parametrize("width", [2, 5])
def test_groups_match_brute_force(spark, width):
    texts = [mutate_text(prose(n // 4), n % 4 * (1 + n % 3), n) for n in range(240)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "x y",
        texts[0].upper(),
        mutate_text(EDGE_CASE_TEXTS[-1], 9, 1),
    ]
    groups_df = near_duplicates(documents(spark, texts), shingle_words=width)
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, width))


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e", "a b c d e f", "g h i j", "g h i j k"]
    groups_df = near_duplicates(documents(spark, texts), shingle_words=2)
    assert_same_rows(
        groups_df, [(0, 4, 0, True), (1, 5, 0, False), (2, 3, 2, True), (3, 4, 3, True)]
    )


def test_large_clusters_and_shared_passages_match_brute_force_when_nodes_exceed_task_size(
    spark,
):
    passage = prose(1)
    texts = [passage] * 150 + [mutate_text(prose(2), 1 + n % 9, n) for n in range(600)]
    texts += [f"{passage} {prose(n, 8 + n % 60)}" for n in range(10, 260)]
    groups_df = near_duplicates(
        documents(spark, texts), shingle_words=2, task_documents=100
    )
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, 2))


def test_near_misses_are_not_verified_against_every_cluster_member(spark, monkeypatch):
    module = import_module("standledger.llm.near_duplicates")
    candidate_counts = []
    original_confirm = module._confirm

    def confirm_spy(texts, cells, **options):
        candidate_counts.append(cells.count())
        return original_confirm(texts, cells, **options)

    monkeypatch.setattr(module, "_confirm", confirm_spy)
    texts = [mutate_text(prose(2), 1 if n < 700 else 11, n) for n in range(1200)]
    groups_df = near_duplicates(documents(spark, texts), shingle_words=2)
    assert_same_rows(groups_df, brute_force_duplicate_groups(texts, 2))
    assert sum(candidate_counts) < 20 * len(texts)


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    texts = [
        prose(1),
        prose(1),
        mutate_text(prose(1), 1, 1),
        prose(2),
        None,
        None,
        prose(1),
    ]
    docs_df = corpus.with_conflicting_columns(
        documents(spark, texts, [4, 4, 9, 7, 1, 2, None])
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        deduped_df.select("doc_id", "count"), [(n, "own") for n in (4, 7, 1, 2, None)]
    )


def test_deduplication_matches_brute_force_without_broadcast_joins(spark, monkeypatch):
    monkeypatch.setattr("standledger.llm.frames.BROADCAST_BYTES", 0)
    monkeypatch.setattr("standledger.llm.frames.ROWS_PER_SALT", 5)
    texts = [prose(1)] * 30 + [mutate_text(prose(2), 1 + n % 4, n) for n in range(90)]
    deduped_df = drop_near_duplicates(documents(spark, texts)).select("doc_id")
    assert_same_rows(
        deduped_df,
        [(row[0],) for row in brute_force_duplicate_groups(texts, 5) if row[3]],
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_rows(near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, medium_project):
    groups_df = queries.near_duplicate_groups(spark, medium_project)
    assert_matches_sql(
        groups_df, corpus.load_statement("near_duplicate_groups"), medium_project
    )


def test_minhash_agreement_approximates_jaccard_similarity():
    texts = [
        text for n in range(100) for text in (prose(n), mutate_text(prose(n), 8, n))
    ]
    hashes, sizes = compute_shingle_sets(pa.array(texts), 2)
    intersection_sizes = compute_intersection_sizes(hashes, sizes)[::2, 1::2].diagonal()
    shingle_sets = [shingles(text, 2) for text in texts]
    assert intersection_sizes.tolist() == [
        len(a & b) for a, b in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    minhashes = compute_minhashes(hashes, sizes, chosen_path.SKETCH_SIZE)
    errors = (minhashes[::2] == minhashes[1::2]).mean(axis=1) - intersection_sizes / (
        sizes[::2] + sizes[1::2] - intersection_sizes
    )
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


def test_pairs_at_threshold_meet_recall_target_at_max_depth():
    forest = chosen_path.ChosenPathForest(0.8, 0.99)
    rng = np.random.default_rng(0)
    num_pairs = 2000
    left = rng.integers(1 << 40, size=(num_pairs, chosen_path.SKETCH_SIZE))
    minhashes = np.concatenate([left, left + (rng.random(left.shape) > 0.8)])
    rows, nodes = np.divmod(np.arange(len(minhashes) * forest.trees), forest.trees)
    for _ in range(forest.max_depth):
        nodes, parents = forest.branch(nodes, rows, minhashes)
        rows = rows[parents]
    pair_nodes, member_counts = np.unique(
        np.column_stack([rows % num_pairs, nodes]), axis=0, return_counts=True
    )
    assert len(set(pair_nodes[member_counts == 2, 0])) >= 0.97 * num_pairs
