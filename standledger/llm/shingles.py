"""Word shingle sets, their MinHash signatures and their exact intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from standledger.llm.arrays import (
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from standledger.llm.text import hash_words, hash_shingles, split_words

#: Maximum number of entries in one block of the set-by-shingle incidence matrix.
_BLOCK_ENTRIES = 1 << 22


def compute_shingle_sets(
    texts: pa.StringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes and the set size of each ASCII-lowercased text."""
    words, word_counts = split_words(pc.ascii_lower(texts))
    shingles, sizes = hash_shingles(hash_words(words), word_counts, width)
    for text_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1]):
        text_shingles.sort()
    text_indices = lengths_to_parent_indices(sizes)
    run_starts, _ = find_runs(text_indices, shingles)
    return shingles[run_starts], np.bincount(
        text_indices[run_starts], minlength=len(texts)
    )


def compute_minhashes(
    shingles: np.ndarray, sizes: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute MinHash signatures of length ``num_hashes``, with one row per set."""
    hashes = (mix(shingles) >> 32).astype(np.uint32)
    multipliers = mix(np.arange(num_hashes)).astype(np.uint32) | 1
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(sizes), num_hashes), np.uint32)
    for hash_index, multiplier in enumerate(multipliers):
        signatures[sizes > 0, hash_index] = np.minimum.reduceat(
            hashes * multiplier, starts
        )
    return mix(signatures)


def compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a square matrix of pairwise intersection sizes, valid only off the diagonal."""
    order = np.argsort(shingles, stable=True)
    _, doc_freqs = find_runs(shingles[order])
    set_indices = lengths_to_parent_indices(sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    shingle_indices = lengths_to_parent_indices(doc_freqs[doc_freqs > 1])
    result = np.zeros((len(sizes), len(sizes)), np.int64)
    block_width = _BLOCK_ENTRIES // len(sizes)
    for block_start in range(0, np.count_nonzero(doc_freqs > 1), block_width):
        start, end = np.searchsorted(
            shingle_indices, [block_start, block_start + block_width]
        )
        block = np.zeros(
            (len(sizes), shingle_indices[end - 1] - block_start + 1), np.float32
        )
        block[set_indices[start:end], shingle_indices[start:end] - block_start] = 1
        result += (block @ block.T).astype(np.int64)
    return result
