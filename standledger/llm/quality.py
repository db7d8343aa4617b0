"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labelling functions vote on every document. Expectation-maximisation (Dawid
and Skene, 1979) uses their agreement to estimate each one's accuracy on good and bad documents.
The resulting posterior labels train a linear scorer on hashed features, which also scores texts
on which all labelling functions abstain.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.llm.arrays import (
    flatten_bytes,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    reduce_segments,
    find_runs,
)
from standledger.llm.frames import sample_approx
from standledger.llm.linear import SparseFeatures, LinearScorer, fit_scorer
from standledger.llm.text import hash_words, apply_text_udf, hash_shingles, split_words
from standledger.sources.files import scratch_folder

HASH_BITS = 15
ABSTAIN, BAD, GOOD = 0, 1, 2

#: Below this word count, feature ratios are unreliable and every labelling function abstains.
MIN_WORDS = 20


class LabellingFunction(NamedTuple):
    """Votes on the fraction of a text's words with a feature, abstaining between the thresholds."""

    trait: str
    good_up_to: float
    bad_from: float


LABELLING_FUNCTIONS = (
    LabellingFunction("has_symbol", 0.08, 0.25),
    LabellingFunction("has_mark_run", 0.03, 0.20),
    LabellingFunction("has_no_letter", 0.15, 0.35),
    LabellingFunction("is_not_plain", 0.25, 0.40),
    LabellingFunction("is_shouted", 0.15, 0.50),
    LabellingFunction("is_not_short_word", 0.90, 0.96),
    LabellingFunction("repeats_previous", 0.10, 0.30),
    LabellingFunction("repeats_nearby", 0.20, 0.35),
    LabellingFunction("repeats_phrase", 0.35, 0.65),
)


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good document and each labelling function's per-class accuracy."""

    good_share: float
    right_on_bad: np.ndarray
    right_on_good: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each document is good, given one row of votes for each."""
        log_odds = (
            np.log(self.good_share / (1 - self.good_share))
            + (votes == GOOD) @ np.log(self.right_on_good / (1 - self.right_on_bad))
            + (votes == BAD) @ np.log((1 - self.right_on_good) / self.right_on_bad)
        )
        return np.exp(-np.logaddexp(0, -log_odds))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> LabelModel:
    """Run expectation-maximisation over distinct vote patterns, weighted by ``counts``.

    Patterns with at least two BAD votes are initialised as bad. Each estimate is smoothed with
    pseudocounts, which keeps it defined when one class never occurs.
    """
    p_good = ((votes == BAD).sum(axis=1) < 2).astype(float)
    for _ in range(iterations):
        good_counts = counts * p_good
        bad_counts = counts * (1 - p_good)
        model = LabelModel(
            good_share=(good_counts.sum() + 2) / (counts.sum() + 3),
            right_on_bad=(bad_counts @ (votes == BAD) + 1)
            / (bad_counts @ (votes != ABSTAIN) + 2),
            right_on_good=(good_counts @ (votes == GOOD) + 9)
            / (good_counts @ (votes != ABSTAIN) + 10),
        )
        p_good = model.posterior(votes)
    return model


def fit_label_model(documents: DataFrame) -> LabelModel:
    """Estimate the labelling functions' accuracies from their votes on all documents.

    Only vote pattern counts are collected: at most ``3 ** len(LABELLING_FUNCTIONS)`` rows.
    """
    base3_powers = 3 ** np.arange(len(LABELLING_FUNCTIONS))
    encoded_votes = apply_text_udf(
        lambda texts: {"pattern": apply_labelling_functions(texts) @ base3_powers},
        "pattern long",
    )
    pattern_counts = (
        documents.select(encoded_votes["pattern"].alias("pattern"))
        .groupBy("pattern")
        .count()
    )
    patterns, counts = (
        column.to_numpy() for column in pattern_counts.toArrow().columns
    )
    order = np.argsort(patterns)
    return estimate_accuracies(patterns[order, None] // base3_powers % 3, counts[order])


def train_quality(
    documents: DataFrame, *, max_training_rows: int = 20_000
) -> LinearScorer:
    """Train a scorer on the posterior labels of about ``max_training_rows`` documents.

    Only ``doc_id`` and ``text`` are read; rows are not deduplicated.
    """
    label_model = fit_label_model(documents)
    posterior = apply_text_udf(
        lambda texts: {"good": label_model.posterior(apply_labelling_functions(texts))},
        "good double",
    )
    sample = sample_approx(documents, max_training_rows, by="doc_id")
    with scratch_folder(documents.sparkSession, "quality") as scratch:
        examples = scratch.keep(
            "examples", sample.select("text", posterior["good"].alias("target"))
        )
        return fit_scorer(
            examples, _extract_hashed_features, 1 << HASH_BITS, penalty=0.1
        )


def score_quality(
    documents: DataFrame, model: LinearScorer, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the full ``text`` is good.

    No rows are dropped. A text that is null or has no words scores 0.
    """
    has_words = F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return documents.withColumn(output_col, model.probability() * has_words.cast("int"))


def apply_labelling_functions(texts: pa.StringArray) -> np.ndarray:
    """Return the vote matrix, with one row per text and one column per labelling function."""
    _, word_counts, features = _extract_word_features(texts)
    votes = np.full((len(texts), len(LABELLING_FUNCTIONS)), ABSTAIN)
    for column, labelling_fn in enumerate(LABELLING_FUNCTIONS):
        match_counts = reduce_segments(
            np.add, features[labelling_fn.trait].astype(np.int32), word_counts
        )
        votes[match_counts <= labelling_fn.good_up_to * word_counts, column] = GOOD
        votes[match_counts >= labelling_fn.bad_from * word_counts, column] = BAD
    votes[word_counts < MIN_WORDS] = ABSTAIN
    return votes


_LOWER, _UPPER, _FOREIGN, _DIGIT, _PUNCTUATION, _SYMBOL, _MARK_RUN = (
    1 << bit for bit in range(7)
)


def _classify_byte(byte: int) -> int:
    if byte >= 128:
        return _FOREIGN
    character = chr(byte)
    if character.isalpha():
        return _LOWER if character.islower() else _UPPER
    if character.isdigit():
        return _DIGIT
    return _PUNCTUATION if character in ".,;:!?'\"()-" else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


def _extract_word_features(
    texts: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return word hashes, word counts per text, and a boolean mask over words for each feature."""
    words, word_counts = split_words(texts)
    hashes = hash_words(words)
    positions = concat_ranges(0, word_counts)
    data, lengths = flatten_bytes(words)
    classes = _BYTE_CLASSES.take(data)
    classes[1:][(data[1:] == data[:-1]) & (classes[1:] >= _PUNCTUATION)] |= _MARK_RUN
    classes[lengths_to_offsets(lengths)[:-1]] &= _MARK_RUN - 1
    word_flags = reduce_segments(np.bitwise_or, classes, lengths)
    has_letter = word_flags & (_LOWER | _UPPER | _FOREIGN) > 0
    is_plain = has_letter & (word_flags & (_DIGIT | _SYMBOL | _MARK_RUN) == 0)

    def is_repeat(lag: int) -> np.ndarray:
        return (hashes == np.roll(hashes, lag)) & (positions >= lag)

    return (
        hashes,
        word_counts,
        {
            "has_symbol": word_flags & _SYMBOL > 0,
            "has_mark_run": word_flags & _MARK_RUN > 0,
            "has_no_letter": ~has_letter,
            "is_not_plain": ~is_plain,
            "is_shouted": (word_flags & (_LOWER | _UPPER) == _UPPER) & (lengths > 1),
            "is_not_short_word": ~(is_plain & (lengths <= 4)),
            "repeats_previous": is_repeat(1),
            "repeats_nearby": is_repeat(1) | is_repeat(2) | is_repeat(3),
            "repeats_phrase": _starts_repeated_phrase(hashes, word_counts),
        },
    )


def _starts_repeated_phrase(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Flag words that start a trigram seen earlier in the same text."""
    trigrams, trigram_counts = hash_shingles(hashes, word_counts, 3)
    keys = trigrams + mix(lengths_to_parent_indices(trigram_counts))
    order = np.argsort(keys)
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], trigram_counts)
    repeated = np.zeros(len(hashes), bool)
    repeated[starts] = True
    repeated[starts[np.minimum.reduceat(order, find_runs(keys[order])[0])]] = False
    return repeated


def _extract_hashed_features(texts: pa.StringArray) -> SparseFeatures:
    """Hash each text's words, word features and feature combinations into sparse features.

    Each value is the square root of the feature's relative frequency in the text.
    """
    hashes, word_counts, features = _extract_word_features(texts)
    text_indices = lengths_to_parent_indices(word_counts)
    combinations = sum(
        mask.astype(np.int32) << bit for bit, mask in enumerate(features.values())
    )

    def build_keys(rows: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        return rows << HASH_BITS | (mix(tokens) >> (64 - HASH_BITS)).astype(np.int64)

    keys = [build_keys(text_indices, hashes), build_keys(text_indices, combinations)]
    keys += [
        build_keys(text_indices[mask], np.array([~bit]))
        for bit, mask in enumerate(features.values())
    ]
    keys, key_counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> HASH_BITS
    # Divide by at least MIN_WORDS so that the words of a very short text are not overweighted.
    frequencies = key_counts / np.maximum(word_counts, MIN_WORDS)[rows]
    return SparseFeatures(rows, keys & ((1 << HASH_BITS) - 1), np.sqrt(frequencies))
