"""Text scoring with prediction by partial matching (PPM) and a word unigram baseline.

The model predicts each byte from the longest context in which it has seen that byte. Escape
probabilities use Howard's method D, and symbols seen in longer contexts are excluded from shorter
ones. The trie is stored as a table, so it need not fit on one machine: each block of documents
receives only the entries that its texts need.

Texts are normalised by lowercasing ASCII letters, joining the words with single spaces and
appending an end marker.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from standledger.llm.arrays import (
    to_list_array,
    flatten_bytes,
    reduce_segments,
    find_runs,
)
from standledger.llm.text import CHUNK_BYTES, iter_text_chunks, split_words
from standledger.llm.workers import coalesce_batches, map_batches
from standledger.sources.files import working_folder

#: Approximate amount of text scored with one slice of the model.
BLOCK_BYTES = 32 << 20

#: Start padding and end marker. Neither byte occurs in valid UTF-8.
_START, _END = b"\xff", b"\xfe"
_SYMBOLS = 256

#: Each row is either a trie entry (``key``) or a ``word``; the unused field is empty or 0.
_COUNTS_SCHEMA = pa.schema(
    {"key": pa.int64(), "word": pa.string(), "count": pa.int64()}
)
_MAX_COUNTS_IN_MEMORY = 1_000_000


@dataclass(frozen=True)
class LanguageModel:
    """A trained PPM model with word unigram counts.

    ``entries`` has ``key, word, value``, where the value is a word count or a log10 trie weight.
    A key packs a byte string after a leading 1 bit. A positive key encodes a context and a symbol,
    and maps to the symbol's conditional probability. A negative key encodes a context and maps to
    its backoff weight: the escape probability, renormalised for exclusion in the next shorter
    context.
    """

    order: int
    entries: DataFrame
    texts: int
    tokens: int
    vocabulary: int


def train_language_model(documents: DataFrame, *, order: int = 4) -> LanguageModel:
    """Train on ``text`` by counting words and byte n-grams with up to ``order`` bytes of context.

    Null texts are treated as empty, and duplicate rows count separately. Empty input yields a
    uniform distribution over bytes.
    """
    if not 0 <= order <= 6:
        raise ValueError("the order must be between 0 and 6")
    work_dir = working_folder(documents.sparkSession, "language-model")
    partial_counts = map_batches(
        documents.selectExpr("string(text) AS text"),
        partial(_count_batches, order=order),
        "key long, word string, count long",
    )
    counts = partial_counts.groupBy("key", "word").agg(F.sum("count").alias("count"))
    counts = work_dir.keep("counts", counts)
    words = counts.where("key = 0")
    trie = work_dir.keep(
        "trie",
        _compute_trie_weights(_with_shorter_contexts(counts.where("key != 0"), order)),
    )
    entries = trie.selectExpr("key", "'' AS word", "value").union(words)
    n_texts, (n_distinct, n_words) = (
        documents.count(),
        words.selectExpr("count(*)", "sum(count)").first(),
    )
    return LanguageModel(
        order, entries, n_texts, (n_words or 0) + n_texts, n_distinct + (n_texts > 0)
    )


def score_texts(
    documents: DataFrame, model: LanguageModel, *, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Score the full ``text`` of each row. A null text is scored as just the end marker.

    Returns ``doc_id``, ``n_tokens`` (words plus the end marker), ``n_known`` (tokens seen in
    training), ``base_score`` (the unigram log10 probability with add-one smoothing), ``score``
    (the PPM log10 probability) and ``bits_per_byte`` (the corresponding code length).
    """
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    total_bytes = (
        texts.selectExpr("sum(coalesce(octet_length(text), 0) + 64)").first()[0] or 0
    )
    block_id = F.pmod(
        F.xxhash64("doc_id", "text"), F.lit(total_bytes // block_bytes + 1)
    )
    partitioned = texts.withColumn("block", block_id).repartition("block")
    order = model.order
    n_end_markers = model.texts
    denominator = model.tokens + model.vocabulary + 1

    def score(rows: pa.Table, entries: pa.Table) -> pa.Table:
        return _score_block(rows, entries, order, n_end_markers, denominator)

    required_entries = map_batches(
        partitioned.sortWithinPartitions("block"),
        partial(_find_required_entries, order=order),
        "block long, key long, word string",
    )
    model_slices = required_entries.join(model.entries, ["key", "word"])
    return (
        partitioned.groupBy("block")
        .cogroup(model_slices.groupBy("block"))
        .applyInArrow(
            score,
            "doc_id long, n_tokens long, n_known long, base_score double, score double, "
            "bits_per_byte double",
        )
    )


def _with_shorter_contexts(ngram_counts: DataFrame, order: int) -> DataFrame:
    """Add continuation counts for shorter contexts. As in PPM's update exclusion, a symbol is
    counted once for each distinct context, one byte longer, in which it occurs."""
    lengths = F.array([F.lit(length) for length in range(2, order + 2)]).cast(
        "array<int>"
    )
    suffixes = ngram_counts.select("key", F.explode(lengths).alias("length"))
    length = F.col("length")
    suffixes = suffixes.select(
        _key_suffix(F.col("key"), length).alias("key"), length
    ).distinct()
    continuation_counts = suffixes.groupBy(
        _key_suffix(F.col("key"), length - 1).alias("key"), (length - 1).alias("length")
    ).count()
    return ngram_counts.select(
        "key", F.lit(order + 1).alias("length"), "count"
    ).unionByName(continuation_counts)


def _compute_trie_weights(counts: DataFrame) -> DataFrame:
    """Convert counts to trie weights. Each window partition and join key has at most 256 rows."""
    counts = counts.withColumn("context", F.shiftright("key", 8))
    context_total = F.sum("count").over(Window.partitionBy("context"))
    symbols = counts.withColumn("share", (F.col("count") - 0.5) / context_total)
    lower_order = symbols.selectExpr("key AS shorter", "share AS shorter_share")
    contexts = (
        symbols.withColumn("shorter", _key_suffix(F.col("key"), F.col("length") - 1))
        .join(lower_order, "shorter", "left")
        .groupBy("context")
        .agg(
            (0.5 * F.count("*") / F.sum("count")).alias("escape"),
            F.sum(F.coalesce("shorter_share", F.lit(1 / _SYMBOLS))).alias("excluded"),
        )
    )
    backoff_weights = contexts.selectExpr(
        "-context AS key", "log10(escape / (1 - excluded)) AS value"
    )
    return symbols.selectExpr("key", "log10(share) AS value").union(backoff_weights)


def _key_suffix(key: Column, length: Column) -> Column:
    leading_one = F.call_function("shiftleft", F.lit(1).cast("long"), 8 * length)
    return key % leading_one + leading_one


def _key_suffixes(keys: np.ndarray, length: int) -> np.ndarray:
    return keys & (256**length - 1) | 256**length


def _encode_ngrams(
    words: pa.Array, counts: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the highest-order n-gram key of every symbol, and the symbol count of each text."""
    joined = pc.binary_join(to_list_array(words, counts), " ").cast(pa.binary())
    data, lengths = flatten_bytes(
        pc.binary_join_element_wise(_START * order, joined, _END, b"")
    )
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">i8", padded, strides=(1,))
    return _key_suffixes(byte_windows, order + 1)[data != _START[0]], lengths - order


def _count_ngrams_and_words(texts: pa.StringArray, order: int) -> pa.Table:
    words, counts = split_words(pc.ascii_lower(texts))
    keys, key_counts = np.unique(
        _encode_ngrams(words, counts, order)[0], return_counts=True
    )
    words, word_counts = words.value_counts().flatten()
    return _build_entries(keys, words).append_column("count", [key_counts, word_counts])


def _build_entries(keys: np.ndarray, words: pa.StringArray) -> pa.Table:
    """Build a ``key, word`` table of trie entries followed by word entries."""
    trie_entries = pa.table({"key": keys, "word": pa.repeat("", len(keys))})
    return pa.concat_tables(
        [trie_entries, pa.table({"key": pa.repeat(0, len(words)), "word": words})]
    )


def _merge_counts(partial_counts: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Merge partial counts, flushing the result whenever it exceeds the in-memory row limit."""

    def sum_counts(tables: list[pa.Table]) -> pa.Table:
        groups = pa.concat_tables(tables).group_by(["key", "word"], use_threads=False)
        return groups.aggregate([("count", "sum")]).rename_columns(_COUNTS_SCHEMA.names)

    merged, pending = _COUNTS_SCHEMA.empty_table(), []
    for counts in partial_counts:
        pending.append(counts)
        if sum(map(len, pending)) > _MAX_COUNTS_IN_MEMORY // 2:
            merged = sum_counts([merged, *pending])
            pending = []
            if len(merged) > _MAX_COUNTS_IN_MEMORY:
                yield merged
                merged = _COUNTS_SCHEMA.empty_table()
    yield sum_counts([merged, *pending])


def _count_batches(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch["text"].fill_null("")
        for batch in coalesce_batches(batches, 2 * CHUNK_BYTES)
    )
    for table in _merge_counts(
        _count_ngrams_and_words(texts, order) for texts in chunks
    ):
        yield from table.to_batches()


def _find_required_entries(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct words, and its n-gram and context keys of every length."""
    slices = (
        batch[start : start + count]
        for batch in batches
        for start, count in zip(*find_runs(batch["block"].to_numpy()))
    )
    for block_id, block_slices in groupby(
        slices, lambda rows: rows["block"][0].as_py()
    ):
        words, ngrams = [], []
        for texts in (
            texts for rows in block_slices for texts in iter_text_chunks(rows["text"])
        ):
            tokenised = split_words(pc.ascii_lower(texts))
            words.append(tokenised[0].unique())
            ngrams.append(pc.unique(_encode_ngrams(*tokenised, order)[0]))
        unique_ngrams = pa.chunked_array(ngrams).unique().to_numpy()
        keys = [
            np.unique(_key_suffixes(unique_ngrams, length + 1))
            for length in range(order + 1)
        ]
        keys += [-np.unique(suffixes >> 8) for suffixes in keys]
        entries = _build_entries(np.concatenate(keys), pa.chunked_array(words).unique())
        yield from entries.add_column(
            0, "block", pa.repeat(block_id, len(entries))
        ).to_batches()


def _score_block(
    block: pa.Table, entries: pa.Table, order: int, n_end_markers: int, denominator: int
) -> pa.Table:
    is_word = pc.equal(entries["key"], 0)
    vocabulary = entries.filter(is_word)
    trie = entries.filter(pc.invert(is_word)).sort_by("key")
    known_words = vocabulary["word"].combine_chunks()
    known_counts = np.append(vocabulary["value"], 0)
    keys = np.append(trie["key"], np.iinfo(np.int64).max)
    weights = np.append(trie["value"], 0)

    baseline_results, ppm_results = [], []
    for texts in iter_text_chunks(block["text"], 5 * CHUNK_BYTES):
        words, counts = split_words(pc.ascii_lower(texts))
        frequencies = known_counts[
            pc.index_in(words, known_words).fill_null(-1).to_numpy()
        ]
        n_known = reduce_segments(
            np.add, (frequencies > 0).astype(np.int64), counts
        ) + (n_end_markers > 0)
        unigram_scores = reduce_segments(
            np.add, np.log10((frequencies + 1) / denominator), counts
        )
        baseline_results.append(
            (
                counts + 1,
                n_known,
                unigram_scores + math.log10((n_end_markers + 1) / denominator),
            )
        )
    for texts in iter_text_chunks(block["text"]):
        ngrams, lengths = _encode_ngrams(*split_words(pc.ascii_lower(texts)), order)
        encoded = pa.array(ngrams).dictionary_encode()
        log_probs = _compute_log_probabilities(
            encoded.dictionary.to_numpy(), keys, weights, order
        )
        scores = reduce_segments(
            np.add, log_probs.take(encoded.indices.to_numpy()), lengths
        )
        ppm_results.append((scores, -scores * math.log2(10) / lengths))
    columns = [
        np.concatenate(column)
        for parts in (baseline_results, ppm_results)
        for column in zip(*parts)
    ]
    names = ["doc_id", "n_tokens", "n_known", "base_score", "score", "bits_per_byte"]
    return pa.table([block["doc_id"], *columns], names)


def _compute_log_probabilities(
    ngrams: np.ndarray, keys: np.ndarray, weights: np.ndarray, order: int
) -> np.ndarray:
    """Return each n-gram's log10 probability, backing off to shorter contexts until one matches."""

    def lookup_weights(query_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(keys, query_keys)
        return keys[indices] == query_keys, weights[indices]

    log_probs = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length in range(order + 1, 0, -1):
        suffixes = _key_suffixes(ngrams[pending], length)
        has_symbol, symbol_weights = lookup_weights(suffixes)
        log_probs[pending] += has_symbol * symbol_weights
        pending = pending[~has_symbol]
        has_context, backoff_weights = lookup_weights(-(suffixes[~has_symbol] >> 8))
        log_probs[pending] += has_context * backoff_weights
    log_probs[pending] -= math.log10(_SYMBOLS)
    return log_probs
