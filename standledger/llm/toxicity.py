"""Toxicity classification using character n-grams scaled by naive Bayes log-count ratios.

Implements the classifier from Wang and Manning, "Baselines and Bigrams" (2012), with logistic loss.
Each n-gram is counted once per text, so a few toxic words in a very long text aren't diluted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.llm.arrays import flatten_bytes, lengths_to_parent_indices, find_runs
from standledger.llm.frames import sample_approx
from standledger.llm.linear import SparseFeatures, LinearScorer, fit_scorer
from standledger.llm.text import iter_text_chunks
from standledger.llm.workers import map_batches
from standledger.sources.files import scratch_folder

#: N-gram lengths in characters, and the hash width in bits.
NGRAM_LENGTHS = range(3, 9)
HASH_BITS = 22

#: Critical value of the G-test at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83

#: Buckets per slice. A task hits most buckets, so counts are shuffled as dense slices, not rows.
_SLICE_SIZE = 1 << 14


def train_toxicity(
    labelled_df: DataFrame,
    *,
    min_ratio: float = 1.0,
    max_training_rows: int = 200_000,
) -> LinearScorer:
    """Train a toxicity classifier on ``text`` and ``label`` (1 for toxic, 0 for clean).

    Log-count ratios are computed over all rows. N-grams that are significantly associated with the
    label and have an absolute log ratio of at least ``min_ratio`` are selected as features. Their
    weights are fitted on a sample of about ``max_training_rows`` rows. Rows with a null or other
    label are ignored, and rows are not deduplicated. With no training rows, every text scores 0.5.
    """
    valid_df = labelled_df.where("label IN (0, 1)")
    columns = ["text", "int(label) AS target"]
    featurizer = _select_informative_ngrams(valid_df.selectExpr(*columns), min_ratio)
    sample_key = "doc_id" if "doc_id" in valid_df.columns else "text"
    sample_df = sample_approx(valid_df, max_training_rows, by=sample_key).selectExpr(
        *columns
    )
    return fit_scorer(sample_df, featurizer, len(featurizer.buckets), penalty=1.0)


def score_toxicity(
    documents_df: DataFrame, model: LinearScorer, output_col: str = "score"
) -> DataFrame:
    """Add or replace ``output_col`` with the probability that the whole ``text`` is toxic.

    No rows are dropped. A null or empty text has no n-grams and gets the model's base rate.
    """
    return documents_df.withColumn(output_col, model.probability())


@dataclass
class _ScaledNgrams:
    """Featurizer that emits the log-count ratio of each selected n-gram present in a text."""

    buckets: np.ndarray
    ratios: np.ndarray

    @cached_property
    def _is_chosen(self) -> np.ndarray:
        bucket_mask = np.zeros(1 << HASH_BITS, bool)
        bucket_mask[self.buckets] = True
        return bucket_mask

    def __call__(self, texts: pa.StringArray) -> SparseFeatures:
        rows, buckets = _extract_distinct_ngrams(texts, self._is_chosen)
        indices = np.searchsorted(self.buckets, buckets)
        return SparseFeatures(rows, indices, self.ratios[indices])


def _extract_distinct_ngrams(
    texts: pa.StringArray, bucket_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, n-gram hash) pairs as two parallel arrays."""
    padded = pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    concatenated = flatten_bytes(padded)[0].tobytes().decode()
    code_points = np.maximum(
        np.frombuffer(concatenated.encode("utf-32-le"), np.uint32), ord(" ")
    )
    text_indices = lengths_to_parent_indices(pc.utf8_length(padded).to_numpy())
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    pair_arrays = []
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[length - 1 :]
        ) * 0x9E3779B1
        if length in NGRAM_LENGTHS:
            buckets = hashes >> (32 - HASH_BITS)
            rows = text_indices[length - 1 :]
            is_valid = rows == text_indices[: len(rows)]
            if bucket_mask is not None:
                is_valid &= bucket_mask.take(buckets)
            pair_arrays.append(rows[is_valid] << HASH_BITS | buckets[is_valid])
    pairs = np.sort(np.concatenate(pair_arrays))
    pairs = pairs[find_runs(pairs)[0]]
    return pairs >> HASH_BITS, pairs & ((1 << HASH_BITS) - 1)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute each n-gram's document frequency per label within one partition."""
    counts = np.zeros((2, 1 << HASH_BITS), np.int32)
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["target"], label))
            ):
                np.add.at(
                    counts[label], _extract_distinct_ngrams(texts)[1], np.int32(1)
                )
    for offset in range(0, 1 << HASH_BITS, _SLICE_SIZE):
        count_slice = counts[:, offset : offset + _SLICE_SIZE]
        downcast_slice = count_slice.astype(np.min_scalar_type(count_slice.max()))
        yield pa.record_batch({"first": [offset], "counts": [downcast_slice.tobytes()]})


def _sum_count_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = defaultdict(lambda: np.zeros((2, _SLICE_SIZE), np.int64))
    for batch in batches:
        for offset, counts in zip(*batch.to_pydict().values()):
            totals[offset] += np.frombuffer(
                counts, f"u{len(counts) // (2 * _SLICE_SIZE)}"
            ).reshape(2, -1)
    for offset, (clean, toxic) in totals.items():
        nonzero = np.flatnonzero(clean + toxic)
        yield pa.record_batch(
            {
                "bucket": offset + nonzero,
                "clean": clean[nonzero],
                "toxic": toxic[nonzero],
            }
        )


def _select_informative_ngrams(
    examples_df: DataFrame, min_ratio: float
) -> _ScaledNgrams:
    sum_exprs = [F.sum(label) for label in ("clean", "toxic")]
    slices_df = map_batches(
        examples_df, _count_ngrams, "first long, counts binary"
    ).repartition("first")
    totals_df = map_batches(
        slices_df, _sum_count_slices, "bucket long, clean long, toxic long"
    )
    with scratch_folder(examples_df.sparkSession, "ngrams") as scratch:
        counts_df = scratch.keep("counts", totals_df)
        total_clean, total_toxic = (
            (total or 0) + 1.0 for total in counts_df.agg(*sum_exprs).first()
        )
        clean, toxic = F.col("clean"), F.col("toxic")
        pooled_rate = (clean + toxic) / (total_clean + total_toxic)
        g_statistic = 2 * sum(
            F.coalesce(count * F.log(count / (pooled_rate * total)), F.lit(0))
            for count, total in ((clean, total_clean), (toxic, total_toxic))
        )
        log_ratio = F.log((toxic + 1) / total_toxic) - F.log((clean + 1) / total_clean)
        selected = (
            counts_df.where(
                (g_statistic >= _CHI_SQUARED_THRESHOLD)
                & (F.abs(log_ratio) >= min_ratio)
            )
            .select("bucket", log_ratio.alias("ratio"))
            .toArrow()
            .sort_by("bucket")
        )
    return _ScaledNgrams(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())
