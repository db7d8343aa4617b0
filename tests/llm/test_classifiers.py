"""Test the quality and toxicity classifiers on held-out texts. All junk and insults are synthetic."""

import random

import numpy as np
import pytest

from standledger.llm import quality, queries, toxicity
from tests.compare import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.sample import frame

CORRUPTIONS = (
    lambda words: [f"{word}#~#" for word in words],
    lambda words: [f"{word.upper()}??" for word in words[:20]] * 6,
    lambda words: [word for word in words[:6] for _ in range(20)],
    lambda words: [f"{word} >" for word in words if len(word) > 4],
)


def make_mixed_quality_texts(seeds):
    """Generate one text per seed, corrupting those whose seed is a multiple of five."""
    return [
        (
            prose(seed)
            if seed % 5
            else " ".join(CORRUPTIONS[seed % 4](prose(seed).split()))
        )
        for seed in seeds
    ]


def insulting(seed, length=120):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for _ in range(3):
        words.insert(
            rng.randrange(length), rng.choice(["Grobnix", "snurfy", "grobnixes"])
        )
    return " ".join(words)


def scores(scored_df):
    return [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]


def test_expectation_maximisation_recovers_accuracies():
    rng = np.random.default_rng(0)
    bad_accuracy = np.array([0.9, 0.6, 0.8, 0.5, 0.7])
    good_accuracy = np.array([0.95, 0.99, 0.8, 0.9, 0.7])
    is_good = rng.random((40_000, 1)) < 0.75
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, good_accuracy, bad_accuracy
    )
    votes = np.where(is_correct == is_good, quality.GOOD, quality.BAD)
    votes[rng.random(votes.shape) < 0.2] = quality.ABSTAIN
    model = quality.estimate_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    assert model.right_on_bad == pytest.approx(bad_accuracy, abs=0.03)
    assert model.right_on_good == pytest.approx(good_accuracy, abs=0.03)


def test_unsupervised_quality_model_generalises_to_unseen_and_edge_case_texts(spark):
    train_df = documents(
        spark, [*make_mixed_quality_texts(range(300)), *EDGE_CASE_TEXTS, prose(1)]
    )
    model = quality.train_quality(corpus.with_conflicting_columns(train_df))
    texts = [
        *make_mixed_quality_texts(range(1000, 1100)),
        prose(7, 5),
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(
        quality.score_quality(
            corpus.with_conflicting_columns(documents(spark, texts)), model
        )
    )
    assert [score >= 0.5 for score in actual[:101]] == [
        seed % 5 > 0 for seed in range(100)
    ] + [True]
    assert actual[101:104] == [0, 0, 0] and all(0 <= score <= 1 for score in actual)


@pytest.mark.parametrize("count", [0, 1, 60])
def test_quality_model_trained_on_clean_corpus_accepts_clean_texts(spark, count):
    model = quality.train_quality(
        documents(spark, [prose(seed) for seed in range(count)])
    )
    assert (
        min(
            scores(
                quality.score_quality(documents(spark, [prose(0), prose(99)]), model)
            )
        )
        >= 0.5
    )


def test_toxicity_model_generalises_to_unseen_and_long_texts(spark):
    rows = [
        (prose(seed), 0) if seed % 6 else (insulting(seed), 1) for seed in range(300)
    ]
    rows += [(text, 0) for text in EDGE_CASE_TEXTS[:5]] + [
        (insulting(1), None),
        rows[0],
    ]
    model = toxicity.train_toxicity(
        frame(spark, "text string, label int", rows).coalesce(3)
    )
    toxic = [
        *map(insulting, range(500, 520)),
        insulting(1, 20_000),
        insulting(2).upper(),
    ]
    clean = [*map(prose, range(500, 520)), prose(1, 20_000), *EDGE_CASE_TEXTS[:-1]]
    docs_df = corpus.with_conflicting_columns(documents(spark, toxic + clean))
    actual = scores(toxicity.score_toxicity(docs_df, model))
    assert [score >= 0.3 for score in actual] == [True] * len(toxic) + [False] * len(
        clean
    )


def test_toxicity_model_does_not_cap_informative_ngrams(spark):
    # Synthetic texts of random letters. Each has over 20,000 n-grams that the other lacks.
    rng = random.Random(0)
    rows = [
        ("".join(rng.choices("abcdefghijklmnop", k=5000)), label) for label in (0, 1)
    ]
    model = toxicity.train_toxicity(
        frame(spark, "text string, label int", rows * 12).coalesce(2)
    )
    assert (model.weights > 0).sum() > 40_000


@pytest.mark.parametrize(("rows", "rate"), [([], 0.5), ([("a", 0), (None, 0)], 0.25)])
def test_toxicity_falls_back_to_smoothed_rate_when_a_class_is_missing(
    spark, rows, rate
):
    model = toxicity.train_toxicity(frame(spark, "text string, label int", rows))
    actual = scores(toxicity.score_toxicity(documents(spark, EDGE_CASE_TEXTS), model))
    assert actual == pytest.approx([rate] * len(EDGE_CASE_TEXTS))
    assert toxicity.score_toxicity(documents(spark, []), model).isEmpty()


def test_quality_and_toxicity_queries_match_held_out_labels(spark, large_project):
    labels_df = queries.read_table(spark, large_project, "labels")
    quality_df = queries.quality_scores(spark, large_project).join(labels_df, "doc_id")
    assert quality_df.selectExpr("avg(int(int(kept) = quality))").first()[0] >= 0.99
    toxicity_df = (
        queries.toxicity_scores(spark, large_project)
        .where("held_out")
        .join(labels_df, "doc_id")
    )
    assert toxicity_df.selectExpr("avg(int(predicted = toxic))").first()[0] >= 0.98
