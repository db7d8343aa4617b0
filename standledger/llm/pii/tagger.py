"""Sequence tagging of full texts with the BiLSTM-CRF, using overlapping character windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from standledger.llm.arrays import flatten_bytes, lengths_to_offsets, concat_ranges
from standledger.llm.pii.network import (
    Network,
    emissions,
    init_network,
    viterbi_forward,
    viterbi_backtrack,
    train,
)
from standledger.llm.pii.patterns import KINDS, Span

#: Each window scores tags for its core and has a margin of context on either side. The margin is
#: as long as the longest value format generated for training.
CORE, MARGIN = 256, 43

#: BIO tagging: 0 is outside any span. Kind ``k`` uses ``2k + 1`` (begin) and ``2k + 2`` (inside).
NUM_TAGS = 2 * len(KINDS) + 1

_WINDOWS_AT_ONCE = 1536
_TRAINING_LENGTH, _TRAINING_WINDOWS = 72, 48

#: Path score differences below this are treated as float32 rounding error.
_ROUNDING_TOLERANCE = 2e-3


def encode_symbols(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return one symbol per code point (its first UTF-8 byte) and the length of each text."""
    data, _ = flatten_bytes(texts)
    return data[data & 0xC0 != 0x80], pc.utf8_length(texts).to_numpy().astype(np.int64)


def spans_to_tags(length: int, spans: list[dict]) -> np.ndarray:
    tags = np.zeros(length, np.uint8)
    for span in spans:
        span_tags = tags[span["start"] : span["end"]]
        span_tags[:] = 2 * KINDS.index(span["kind"]) + 2
        span_tags[:1] -= 1
    return tags


def fit(symbols: np.ndarray, tags: np.ndarray, steps: int, seed: int = 0) -> Network:
    """Train a new network on random windows of one long sequence."""
    rng = np.random.default_rng(seed)
    symbols = np.pad(symbols, _TRAINING_LENGTH, constant_values=ord(" "))
    tags = np.pad(tags, _TRAINING_LENGTH)

    def sample_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        while True:
            starts = rng.integers(
                len(symbols) - _TRAINING_LENGTH, size=_TRAINING_WINDOWS
            )
            positions = starts + np.arange(_TRAINING_LENGTH)[:, None]
            yield symbols[positions], tags[positions]

    network = init_network(NUM_TAGS, rng)
    # Initialise embeddings similarly within each character class so rare characters generalise.
    for first, last in (b"az", b"AZ", b"09", b"\xc0\xff"):
        class_embeddings = network.embedding[:, first : last + 1]
        class_embeddings[:] = (
            0.1 * class_embeddings + 2 * network.embedding[:, first, None]
        )
    train(network, sample_batches(), steps)
    return network


def predict_spans(
    network: Network, texts: pa.StringArray
) -> Iterator[tuple[int, Span]]:
    """Yield a (text index, span) pair for each span the network predicts.

    The scores of all cores of a text are decoded as one sequence before spans are extracted, so
    a value that crosses a window boundary cannot get conflicting predictions.
    """
    symbols, lengths = encode_symbols(texts)
    window_counts = -(-lengths // CORE)
    offsets = lengths_to_offsets(window_counts * CORE + MARGIN) + MARGIN
    sequence = np.full(offsets[-1] + CORE + MARGIN, ord(" "), np.uint8)
    sequence[concat_ranges(offsets[:-1], lengths)] = symbols
    starts = np.repeat(offsets[:-1], window_counts) + CORE * concat_ranges(
        0, window_counts
    )

    tags = np.zeros(len(sequence), np.int8)
    decoded = _decode_adjacent_windows(network, sequence, starts)
    has_span = decoded.any(axis=0)
    tags[starts[has_span] + np.arange(CORE)[:, None]] = decoded[:, has_span]

    tagged_positions = np.flatnonzero(tags)
    is_span_start = (tags[tagged_positions] % 2 == 1) | (
        tags[tagged_positions - 1] == 0
    )
    for positions in np.split(tagged_positions, np.flatnonzero(is_span_start))[1:]:
        row = int(np.searchsorted(offsets, positions[0], "right")) - 1
        kind = KINDS[np.bincount((tags[positions] - 1) // 2).argmax()]
        start = positions[0] - offsets[row]
        end = min(positions[-1] + 1 - offsets[row], lengths[row])
        if start < end:
            yield row, Span(kind, int(start), int(end), by_pattern=False)


def _decode_adjacent_windows(
    network: Network, sequence: np.ndarray, starts: np.ndarray
) -> np.ndarray:
    """Decode the cores at ``starts``, equivalent to a single Viterbi pass over adjacent cores.

    Cores are decoded in batches using estimates of their incoming path scores and of the next
    tag. A core is decoded again whenever a neighbour's result invalidates an estimate.
    """
    windows = sliding_window_view(sequence, CORE + 2 * MARGIN)
    transitions = network.transitions
    has_prev = np.diff(starts, prepend=starts[:1]) == CORE
    has_next = np.roll(has_prev, -1)

    def propagate_scores(final_scores: np.ndarray) -> np.ndarray:
        return (
            (final_scores - final_scores.max(axis=0))[:, None] + transitions[:, :, None]
        ).max(axis=0)

    tags = np.zeros((CORE, len(starts)), np.int8)
    entry_scores, exit_scores = np.zeros((2, NUM_TAGS, len(starts)), transitions.dtype)
    next_scores = transitions[:, :1] * has_next
    pending = np.arange(len(starts))
    is_first_pass = True
    while len(pending):
        for batch in np.array_split(pending, len(pending) // _WINDOWS_AT_ONCE + 1):
            scores = emissions(network, windows[starts[batch] - MARGIN].T)[
                MARGIN:-MARGIN
            ]
            if is_first_pass:
                exit_estimates = viterbi_forward(network, scores[-MARGIN:, :, :-1])[-1]
                entry_scores[:, batch[1:]] = (
                    propagate_scores(exit_estimates) * has_prev[batch[1:]]
                )
            scores[0] += entry_scores[:, batch]
            trellis = viterbi_forward(network, scores)
            exit_scores[:, batch] = trellis[-1]
            trellis[-1] += next_scores[:, batch]
            tags[:, batch] = viterbi_backtrack(network, trellis)
        new_entry_scores = propagate_scores(np.roll(exit_scores, 1, axis=1)) * has_prev
        next_scores = transitions[:, np.roll(tags[0], -1)] * has_next
        entry_mismatch = (
            np.abs(new_entry_scores - entry_scores).max(axis=0) > _ROUNDING_TOLERANCE
        )
        exit_mismatch = (exit_scores + next_scores).argmax(axis=0) != tags[-1]
        entry_scores[:, entry_mismatch] = new_entry_scores[:, entry_mismatch]
        pending = np.flatnonzero(entry_mismatch | exit_mismatch)
        is_first_pass = False
    return tags
