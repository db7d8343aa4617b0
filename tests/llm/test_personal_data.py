"""Test PII patterns, the neural tagger and masking. All addresses and numbers are synthetic."""

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from standledger.llm import pii, queries
from standledger.llm.pii import examples, network
from standledger.llm.pii.patterns import KINDS, find_pattern_spans
from standledger.llm.pii.tagger import CORE, MARGIN, NUM_TAGS, predict_spans
from tests.compare import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.findall("[0-9]", match[0])[::-1]
            luhn_sum = sum(
                int(c)
                for n, digit in enumerate(digits)
                for c in str(int(digit) << n % 2)
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 12 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    docs_df = documents(spark, [*map(prose, range(200)), *EDGE_CASE_TEXTS])
    return pii.train_tagger(
        pii.label_excerpts(corpus.with_conflicting_columns(docs_df))
    )


def collect_spans(spark, texts, tagger):
    spans_df = pii.find_personal_data(
        corpus.with_conflicting_columns(documents(spark, texts)), tagger
    )
    return [
        list(map(tuple, row.spans))
        for row in sorted(spans_df.select("doc_id", "spans").collect())
    ]


def test_optimised_patterns_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"..  -+@_(a0é٣",
        "0255",
        "256",
        "1.2",
        ".7",
        "4111",
        "+49",
        "x@y.z",
        "000000",
    ]
    for text in ("".join(rng.choices(fragments, k=14)) for _ in range(30_000)):
        assert [span[:3] for span in find_pattern_spans(text)] == list(
            reference_spans(text)
        )
    assert find_pattern_spans("a" * 1_000_000 + " @ " + "1" * 1_000_000) == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.Network(
        *(a + rng.normal(0, 0.1, a.shape) for a in network.init_network(3, rng))
    )
    symbols = rng.integers(5, size=(9, 4))
    tags = rng.integers(3, size=(9, 4))
    loss, gradients = network.loss_and_gradient(weights, symbols, tags)
    for name, array, gradient in zip(weights._fields, weights, gradients):
        step = 1e-8 * rng.normal(size=array.shape)
        perturbed_loss, _ = network.loss_and_gradient(
            weights._replace(**{name: array + step}), symbols, tags
        )
        assert (perturbed_loss - loss) / 1e-8 == pytest.approx(
            (gradient * step).sum() / 1e-8, rel=1e-3
        )


def test_viterbi_decode_matches_exhaustive_search():
    rng = np.random.default_rng(1)
    paths = np.array(list(product(range(3), repeat=4)))
    for _ in range(30):
        transitions = rng.normal(size=(3, 3))
        emissions = rng.normal(size=(4, 3, 200))
        emissions[:, 0] += np.linspace(0, 6, 200)
        transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        path_scores = (
            emissions[np.arange(4), paths].sum(axis=1) + transition_scores[:, None]
        )
        weights = network.init_network(3, rng)._replace(transitions=transitions)
        best_paths = paths[path_scores.argmax(axis=0)].T
        assert (network.viterbi_decode(weights, emissions) == best_paths).all()


def test_windows_are_decoded_as_one_sequence(monkeypatch):
    rng = np.random.default_rng(2)
    emission_table = rng.normal(size=(256, NUM_TAGS))
    transitions = rng.normal(size=(NUM_TAGS, NUM_TAGS)) / 10 + 8 * np.diag(
        np.arange(NUM_TAGS) % 2 == 0
    )
    weights = network.init_network(NUM_TAGS, rng)._replace(transitions=transitions)

    def fake_emissions(_, symbols):
        return emission_table[symbols].swapaxes(1, 2)

    monkeypatch.setattr("standledger.llm.pii.tagger.emissions", fake_emissions)
    monkeypatch.setattr("standledger.llm.pii.tagger._WINDOWS_AT_ONCE", 7)
    char_codes = rng.integers(33, 127, (20, 5 * CORE), np.uint8)
    texts = pa.array([row.tobytes().decode() for row in char_codes])
    windowed_spans = list(predict_spans(weights, texts))
    monkeypatch.setattr("standledger.llm.pii.tagger.CORE", 5 * CORE)
    assert windowed_spans and windowed_spans == list(predict_spans(weights, texts))


def test_longest_generated_value_fits_in_window_margin():
    rng = random.Random(7)
    assert (
        max(len(examples.generate_value(kind, rng)) for kind in KINDS * 2000) <= MARGIN
    )


def test_detects_unseen_values_across_window_boundaries(spark, tagger):
    rng, texts, expected = random.Random(5), [], []
    for seed in range(400):
        kind = KINDS[seed % 4]
        prefix = prose(1000 + seed)[: CORE - seed % 37] + " "
        value = examples.generate_value(kind, rng)
        texts.append(f"é{prefix}{value} {prose(seed, 20)}")
        expected.append((kind, len(prefix) + 1, len(prefix) + 1 + len(value)))
    detected = collect_spans(spark, texts, tagger)
    tagger_hits = [
        (*span, False) in doc_spans
        for span, doc_spans in zip(expected, detected)
        if (*span, True) not in doc_spans
    ]
    assert len(tagger_hits) > 100 and np.mean(tagger_hits) >= 0.85
    for text, doc_spans in zip(texts, detected):
        assert {span[:3] for span in doc_spans if span[3]} == set(reference_spans(text))


def test_no_false_positives_on_clean_and_edge_case_texts(spark, tagger):
    rng = random.Random(6)
    texts = [
        f"{prose(2000 + n)} {examples.generate_value(None, rng)} {prose(n, 9)}"
        for n in range(300)
    ]
    assert not any(collect_spans(spark, [*texts, *EDGE_CASE_TEXTS], tagger))


def test_masking_replaces_only_detected_spans(spark, tagger):
    texts = [
        "é a@b.org or 10.0.0.1@b.org, 4111 1111 1111 1111.",
        "the (555) 010-9999 of",
        None,
        "",
    ]
    masked_df = pii.mask_personal_data(documents(spark, texts * 2), tagger)
    expected = ["é <EMAIL> or <EMAIL>, <CARD>.", "the <PHONE> of", None, ""]
    assert [row[1] for row in sorted(collect_rows(masked_df))] == expected * 2


def test_tagger_trained_on_empty_input_returns_only_pattern_matches(spark):
    empty_df = documents(spark, [])
    tagger = pii.train_tagger(pii.label_excerpts(empty_df), steps=20)
    assert pii.find_personal_data(empty_df, tagger).isEmpty()
    assert collect_spans(spark, ["at 1.2.3.4 now"], tagger) == [[("ip", 3, 10, True)]]


def test_query_counts_and_digests_match_reference_spans(spark, medium_project):
    docs_df = queries.read_table(spark, medium_project, "documents")
    rows = (
        queries.personal_data_report(spark, medium_project)
        .join(docs_df, "doc_id")
        .collect()
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        spans = sorted(reference_spans(row.text), key=lambda span: span[1])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialised.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            serialised.count(kind) for kind in KINDS
        ]
        assert set(serialised.split(",")) <= {"", *row.spans.split(",")}
