"""Test the language model against a symbol-by-symbol PPM coder and reference SQL."""

import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from standledger.llm import queries
from standledger.llm.language_model import score_texts, train_language_model
from tests.compare import assert_same_rows, connect_duckdb
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


class ReferencePpmCoder:
    """Textbook PPM coder using escape method D, update exclusion and symbol exclusion."""

    def __init__(self, order, texts):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for contexts, symbol in self.steps(text):
                for context in contexts:
                    self.seen[context][symbol] += 1
                    if self.seen[context][symbol] > 1:
                        break

    def steps(self, text):
        data = (
            b"\xff" * self.order + " ".join(corpus.split_words(text)).encode() + b"\xfe"
        )
        for end in range(self.order, len(data)):
            yield [data[start:end] for start in range(end - self.order, end + 1)], data[
                end
            ]

    def probability(self, contexts, symbol):
        escape_prob, excluded = 1.0, set()
        for counts in filter(None, map(self.seen.get, contexts)):
            discounted_counts = {
                other: n - 0.5 for other, n in counts.items() if other not in excluded
            }
            total = sum(discounted_counts.values()) + len(counts) / 2
            if symbol in discounted_counts:
                return escape_prob * discounted_counts[symbol] / total
            escape_prob *= len(counts) / 2 / total
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


@pytest.mark.parametrize("order", [0, 4, 6])
def test_scores_match_reference_ppm_coder(spark, order):
    train_texts = [*map(prose, range(30)), prose(0), *EDGE_CASE_TEXTS[:5]]
    texts = [*map(prose, range(25, 40)), prose(39), "Zq THE qz", *EDGE_CASE_TEXTS[:6]]
    coder = ReferencePpmCoder(order, train_texts)
    contexts, _ = list(coder.steps("the kalo"))[-1]
    assert sum(
        coder.probability(contexts, symbol) for symbol in range(256)
    ) == pytest.approx(1)

    model = train_language_model(
        corpus.with_conflicting_columns(documents(spark, train_texts)), order=order
    )
    scored_df = score_texts(
        corpus.with_conflicting_columns(documents(spark, texts)),
        model,
        block_bytes=9000,
    )
    assert_same_rows(
        scored_df.select("doc_id", "score"), enumerate(map(coder.score, texts))
    )


def test_untrained_model_assigns_uniform_byte_probabilities(spark):
    model = train_language_model(documents(spark, []))
    scored_df = score_texts(documents(spark, EDGE_CASE_TEXTS), model).select(
        "n_tokens", "n_known", "bits_per_byte"
    )
    assert_same_rows(
        scored_df,
        [(len(corpus.split_words(text)) + 1, 0, 8.0) for text in EDGE_CASE_TEXTS],
    )
    assert score_texts(documents(spark, []), model).isEmpty()


def test_baseline_matches_reference_sql_and_low_quality_texts_score_worse(
    spark, medium_project
):
    scored_df = queries.language_model_scores(spark, medium_project).cache()
    connection = connect_duckdb(medium_project)
    doc_ids = [
        doc_id
        for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [
        doc_id for doc_id in doc_ids if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    connection.register("held_out", pa.table({"doc_id": held_out}))
    expected = connection.sql(corpus.load_statement("unigram_scores"))
    assert_same_rows(scored_df.select(expected.columns), expected.fetchall())

    labelled_df = scored_df.where("held_out").join(
        queries.read_table(spark, medium_project, "labels"), "doc_id"
    )
    cost_by_quality = dict(
        labelled_df.selectExpr("quality", "-score / n_tokens AS cost")
        .groupBy("quality")
        .avg("cost")
        .collect()
    )
    assert cost_by_quality[0] > cost_by_quality[1]
