"""Vectorised text processing within a Spark task, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from standledger.llm.arrays import (
    flatten_bytes,
    mix,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    reduce_segments,
)
from standledger.llm.workers import release_memory, use_small_batches

#: Texts are processed in chunks of this many bytes. A longer text gets its own chunk.
CHUNK_BYTES = 1_200_000

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def iter_text_chunks(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.StringArray]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for chunk_slice in slice_by_size(sizes + 64, max_bytes):
        chunk = texts[chunk_slice].fill_null("").cast(pa.string())
        yield chunk.combine_chunks() if isinstance(chunk, pa.ChunkedArray) else chunk


def apply_text_udf(
    function: Callable[[pa.StringArray], Mapping[str, object]],
    schema: str,
    text_col: str = "text",
) -> Column:
    """Apply ``function`` to chunks of texts in an Arrow UDF, returning a ``schema`` struct."""

    @F.arrow_udf(schema)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = [
                pa.record_batch(function(chunk)) for chunk in iter_text_chunks(texts)
            ]
            yield pa.concat_batches(results).to_struct_array()
        release_memory()

    use_small_batches(SparkSession.active())
    # Mark the UDF nondeterministic so Spark doesn't evaluate it again for a filter on its result.
    return process_batches.asNondeterministic()(F.col(text_col).cast("string"))


def split_words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    word_counts = reduce_segments(
        np.add, non_empty.astype(np.int64), pc.list_value_length(word_lists).to_numpy()
    )
    return words if non_empty.all() else words.filter(non_empty), word_counts


def hash_words(words: pa.StringArray) -> np.ndarray:
    """Compute a 64-bit hash of each word, reading it in 8-byte blocks."""
    data, lengths = flatten_bytes(words)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * concat_ranges(0, block_counts)
    remaining = np.repeat(lengths, block_counts) - block_offsets
    blocks = uint64_view[
        np.repeat(lengths_to_offsets(lengths)[:-1], block_counts) + block_offsets
    ]
    blocks &= _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    return reduce_segments(np.add, mix(blocks ^ mix(remaining)), block_counts)


def hash_shingles(
    hashes: np.ndarray, word_counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word shingle and the shingle count of each text.

    A text with fewer than ``width`` words produces one shingle, and an empty text produces none.
    """
    shingle_counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
    available_words = np.repeat(word_counts, shingle_counts)
    shingles = hashes[starts]
    for offset in range(1, width):
        extended = mix(shingles) + hashes.take(starts + offset, mode="clip")
        shingles = np.where(offset < available_words, extended, shingles)
    return shingles, shingle_counts
