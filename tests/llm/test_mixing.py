"""Test raking to target marginals and sampling with the resulting probabilities."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from standledger.llm import frames, mixing, raking
from standledger.llm.mixing import PowerSmoothing, mix_to_targets
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus


@pytest.fixture
def skewed(spark):
    return spark.range(30_000).selectExpr(
        "id AS doc_id",
        "CASE WHEN id % 10 < 7 THEN 'web' WHEN id % 10 < 9 THEN 'books' END AS source",
        "if(id % 7 < 2 OR id % 20 = 8, 'de', 'en') AS lang",
        "int(sqrt(id % 23)) AS subject",
        "if(id % 101 = 0, NULL, 50 + id % 13 * 20) AS n_tokens",
    )


def shares(df, column, weight_expr):
    totals = dict(
        collect_rows(df.groupBy(column).agg(F.sum(F.expr(f"{weight_expr} * n_tokens"))))
    )
    return {value: total / sum(totals.values()) for value, total in totals.items()}


def test_mix_matches_all_three_target_marginals(skewed):
    sources = {"web": 0.5, "books": 0.3, None: 0.2}
    languages = {"en": 0.5, "de": 0.5}
    targets = {
        "source": sources | {"absent": 1},
        "lang": languages,
        "subject": PowerSmoothing(0, 9),
    }
    mixed_df = mix_to_targets(corpus.with_conflicting_columns(skewed), targets).cache()
    expected = {
        "source": sources,
        "lang": languages,
        "subject": dict.fromkeys(range(5), 0.2),
    }
    for column, target in expected.items():
        assert shares(mixed_df, column, "probability") == pytest.approx(
            target, abs=0.001
        )
        assert shares(mixed_df, column, "int(sampled)") == pytest.approx(
            target, abs=0.03
        )
    summary_df = mixed_df.selectExpr(
        "count(*)", "max(probability)", "min(probability) > 0", "max(cell)"
    )
    assert_same_rows(summary_df, [(30_000, 1.0, True, "own")])


def test_sampling_meets_token_budget_and_is_independent_of_partitioning(skewed):
    def mix(df):
        return mix_to_targets(
            df, {"source": {"web": 1, "books": 1}}, token_budget=200_000
        )

    mixed_df = mix(skewed)
    assert mixed_df.selectExpr("sum(probability * n_tokens)").first()[
        0
    ] == pytest.approx(200_000)
    assert mixed_df.where("source IS NULL AND probability > 0").isEmpty()
    assert_same_rows(
        mix(skewed.repartition(5)).where("sampled"), mixed_df.where("sampled")
    )


def test_rare_values_are_not_dropped(skewed):
    docs_df = skewed.withColumn("source", F.expr("if(doc_id % 3 = 0, -1, doc_id)"))
    mixed_df = mix_to_targets(docs_df.union(docs_df), {"source": PowerSmoothing(1)})
    assert mixed_df.where("sampled").count() == 60_000


def test_high_cardinality_column_gets_one_target_per_value(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id < 1000, -1, id % 1000) AS source", "100 AS n_tokens"
    )
    mixed_df = mix_to_targets(docs_df, {"source": PowerSmoothing(0.5)})
    weights = {-1: 1000**0.5} | dict.fromkeys(range(1000), 2**0.5)
    expected = {
        source: weight / sum(weights.values()) for source, weight in weights.items()
    }
    assert shares(mixed_df, "source", "probability") == pytest.approx(expected)
    assert mixed_df.where("source >= 0 AND sampled").count() == 2000


def test_distributed_raking_matches_in_memory_raking(spark, monkeypatch):
    cells = [
        (0, "a", "en", 30),
        (1, "a", None, 29),
        (2, None, "en", 10),
        (3, None, None, 10),
    ]
    cells += [(4, "unnamed", "en", 5), (5, "a", "de", 0), (6, "unnamed", "de", 0)]
    docs_df = spark.createDataFrame(
        cells, "doc_id long, source string, lang string, n_tokens long"
    )
    targets = {"source": {"a": 1, None: 1}, "lang": PowerSmoothing(0)}
    # A few iterations are enough to show that both implementations apply the same updates.
    monkeypatch.setattr(raking, "_SWEEPS", 2)
    in_memory_rows = collect_rows(mix_to_targets(docs_df, targets))
    assert [row[4] for row in sorted(in_memory_rows)[4:]] == [0, 1, 0]
    monkeypatch.setattr(raking, "CELLS_IN_MEMORY", 0)
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 400)
    assert_same_rows(mix_to_targets(docs_df, targets), in_memory_rows)


def test_tiny_source_does_not_shrink_overall_sample(skewed):
    docs_df = skewed.withColumn("source", F.expr("doc_id = 1"))
    assert (
        mix_to_targets(docs_df, {"source": PowerSmoothing()}).where("sampled").count()
        > 19_500
    )


def test_raking_preserves_odds_ratio_and_handles_conflicting_targets():
    def calibrate(table, budget):
        levels = np.indices((2, 2)).reshape(2, 4)
        targets = np.array([[0.5, 0.5], [0.3, 0.7]])
        cells = raking.InMemoryCells(table.ravel(), levels, targets)
        return raking.calibrate(cells, budget).reshape(2, 2)

    probabilities = calibrate(np.array([[90.0, 10], [20, 30]]), budget=10)
    assert np.linalg.det(probabilities) == pytest.approx(0)
    conflict_probs = calibrate(np.diag([100.0, 100]), budget=np.inf)
    assert (
        np.isfinite(conflict_probs).all()
        and conflict_probs.max() == pytest.approx(1)
        and conflict_probs.diagonal().all()
    )


@pytest.mark.parametrize(
    "texts", [[], [*corpus.EDGE_CASE_TEXTS, "FOREST forest carbon", "forest"]]
)
def test_every_text_gets_token_count_and_topic(spark, texts):
    docs_df = corpus.documents(spark, texts).withColumn(
        "about", mixing.describe_texts()
    )
    mixed_df = mix_to_targets(
        docs_df.select("doc_id", "about.*"), {"topic": PowerSmoothing()}
    )
    rows = sorted(collect_rows(mixed_df))
    assert [row[1] for row in rows] == [
        len(corpus.split_words(text)) + 1 for text in texts
    ]
    assert all(0 <= row[2] < 8 and 0 < row[3] <= 1 for row in rows)
    assert len({row[2] for row in rows[-2:]}) <= 1
