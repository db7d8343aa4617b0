"""A bidirectional LSTM with a linear-chain CRF on top, in NumPy.

The architecture is that of Lample et al., "Neural Architectures for Named Entity Recognition"
(2016), at character level. Piecewise linear gates and clipped cell states make it several times
cheaper than with exponential-based activations. Arrays have shape (time, features, windows).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SYMBOLS, EMBEDDING, HIDDEN = 256, 7, 12


class Network(NamedTuple):
    """BiLSTM-CRF weights. The first axis of ``gates`` and ``output`` is the direction."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray


def init_network(num_tags: int, rng: np.random.Generator) -> Network:
    gates = rng.normal(0, 0.12, (2, 4 * HIDDEN, HIDDEN + EMBEDDING + 1))
    gates[:, :, -1] = np.repeat([0.5, 0.75, 0.6, 0], HIDDEN)
    weights = (
        rng.normal(0, 0.3, (EMBEDDING, SYMBOLS)),
        gates,
        rng.normal(0, 0.5, (2, num_tags, HIDDEN)),
        np.zeros((num_tags, 1)),
        np.zeros((num_tags, num_tags)),
    )
    return Network(*(array.astype(np.float32) for array in weights))


def emissions(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Compute emission scores per position and tag for ``symbols`` of shape (time, windows)."""
    scores = np.empty(
        (2, len(symbols), len(network.transitions), symbols.shape[1]), np.float32
    )
    for t, (_, _, _, hidden) in enumerate(_run_lstm_steps(network, symbols)):
        np.matmul(network.output, hidden, out=scores[:, t])
    scores[0] += scores[1, ::-1]
    scores[0] += network.output_bias
    return scores[0]


def viterbi_decode(network: Network, scores: np.ndarray) -> np.ndarray:
    """Return the highest-scoring tag sequence for each window using the Viterbi algorithm."""
    return viterbi_backtrack(network, viterbi_forward(network, scores))


def viterbi_forward(network: Network, scores: np.ndarray) -> np.ndarray:
    """Compute the score of the best path to each tag at each position."""
    transitions = network.transitions
    trellis = scores.copy()
    for t in range(1, len(trellis)):
        trellis[t] += (trellis[t - 1][:, None] + transitions[:, :, None]).max(axis=0)
    return trellis


def viterbi_backtrack(network: Network, trellis: np.ndarray) -> np.ndarray:
    """Recover the tag sequence by backtracking from the highest final score in ``trellis``."""
    transitions = network.transitions
    # Most windows end in tag 0 and reach it from tag 0 at every step, so they skip backtracking.
    all_outside = (
        (trellis[:-1] + transitions[:, :1]).max(axis=1)
        == trellis[:-1, 0] + transitions[0, 0]
    ).all(axis=0)
    to_trace = np.flatnonzero(~all_outside | (trellis[-1].argmax(axis=0) > 0))
    tags = np.zeros((len(trellis), len(all_outside)), np.int8)
    next_scores = 0
    for t in reversed(range(len(trellis))):
        tags[t, to_trace] = best_tags = (
            trellis[t].take(to_trace, axis=1) + next_scores
        ).argmax(axis=0)
        next_scores = transitions.take(best_tags, axis=1)
    return tags


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
) -> None:
    """Train the weights in place with Adam on batches of symbols and their ground-truth tags."""
    first_moments, second_moments = (
        [np.zeros_like(array) for array in network] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, steps + 1), batches):
        _, grads = loss_and_gradient(network, symbols, tags)
        clip_scale = min(
            1, 20 / (1e-9 + np.sqrt(sum((grad**2).sum() for grad in grads)))
        )
        learning_rate = 0.02 * min(1, step / 10, 2.5 * (1.01 - step / steps))
        for name, weights, grad, m, v in zip(
            Network._fields, network, grads, first_moments, second_moments
        ):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.02 * ((clip_scale * grad) ** 2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.98**step)) + 1e-6)
            weights -= learning_rate * (0.4 if name == "gates" else 1.5) * update


def loss_and_gradient(
    network: Network, symbols: np.ndarray, tags: np.ndarray
) -> tuple[float, Network]:
    """Return the mean negative log-likelihood over windows and its gradient for every weight."""
    states = [
        [array.copy() for array in state] for state in _run_lstm_steps(network, symbols)
    ]
    inputs, gates, cells, hidden = (np.stack(arrays) for arrays in zip(*states))
    direction_scores = network.output @ hidden
    loss, score_grad, transition_grad = _crf_loss(
        direction_scores[:, 0] + direction_scores[::-1, 1] + network.output_bias,
        network.transitions,
        tags,
    )
    direction_grad = np.stack([score_grad, score_grad[::-1]], axis=1)
    hidden_grad = network.output.mT @ direction_grad

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    prev_cells = np.concatenate([np.zeros_like(cells[:1]), cells[:-1]])
    gate_grad = np.stack([candidate, prev_cells, cells, input_gate], axis=2)
    lower_bounds = np.repeat([0, 0, 0, -1], HIDDEN)[:, None]
    gate_grad *= ((gates > lower_bounds) & (gates < 1)).reshape(gate_grad.shape)
    flat_gate_grad = gate_grad.reshape(gates.shape)
    unclipped = np.abs(cells) < 1
    recurrent_weights = np.ascontiguousarray(network.gates[:, :, :HIDDEN].mT)
    d_hidden = d_cell = 0
    for t in reversed(range(len(symbols))):
        d_hidden = d_hidden + hidden_grad[t]
        d_cell = (d_cell + d_hidden * output_gate[t]) * unclipped[t]
        gate_grad[t, :, :2] *= d_cell[:, None]
        gate_grad[t, :, 2] *= d_hidden
        gate_grad[t, :, 3] *= d_cell
        d_hidden = recurrent_weights @ flat_gate_grad[t]
        d_cell = d_cell * forget_gate[t]

    input_grad = network.gates[:, :, HIDDEN:-1].mT @ flat_gate_grad
    input_grad = (input_grad[:, 0] + input_grad[::-1, 1]).swapaxes(0, 1)
    return loss, Network(
        np.stack(
            [np.bincount(symbols.ravel(), row.ravel(), SYMBOLS) for row in input_grad]
        ),
        (flat_gate_grad @ inputs.mT).sum(axis=0),
        (direction_grad @ hidden.mT).sum(axis=0),
        score_grad.sum(axis=(0, 2))[:, None],
        transition_grad,
    )


def _run_lstm_steps(
    network: Network, symbols: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both directions together, yielding inputs, gates, cell and hidden states per step.

    The yielded buffers are reused, so callers must copy any they need after the next step.
    """
    num_windows = symbols.shape[1]
    dtype = network.gates.dtype
    inputs = np.ones((2, HIDDEN + EMBEDDING + 1, num_windows), dtype)
    gates = np.empty((2, 4 * HIDDEN, num_windows), dtype)
    cells, hidden = np.zeros((2, 2, HIDDEN, num_windows), dtype)
    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
    hard_sigmoid_gates = gates[:, : 3 * HIDDEN]
    embedded = network.embedding.take(symbols, axis=1)
    for t in range(len(symbols)):
        inputs[:, :HIDDEN] = hidden
        inputs[0, HIDDEN:-1], inputs[1, HIDDEN:-1] = embedded[:, t], embedded[:, ~t]
        np.matmul(network.gates, inputs, out=gates)
        hard_sigmoid_gates.clip(0, 1, out=hard_sigmoid_gates)
        candidate.clip(-1, 1, out=candidate)
        cells *= forget_gate
        cells += np.multiply(input_gate, candidate, out=hidden)
        cells.clip(-1, 1, out=cells)
        np.multiply(output_gate, cells, out=hidden)
        yield inputs, gates, cells, hidden


def _crf_loss(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the CRF loss and its score and transition gradients using forward-backward."""
    seq_len, _, num_windows = scores.shape
    shifted = scores - scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(shifted.astype(float))
    exp_transitions = np.exp(transitions.astype(float))
    alpha = exp_scores.copy()
    beta = np.ones_like(exp_scores)
    scales = np.empty((seq_len, 1, num_windows))
    for t in range(seq_len):
        if t:
            alpha[t] *= exp_transitions.T @ alpha[t - 1]
        scales[t] = alpha[t].sum(axis=0)
        alpha[t] /= scales[t]
    exp_scores /= scales
    for t in reversed(range(seq_len - 1)):
        beta[t] = exp_transitions @ (exp_scores[t + 1] * beta[t + 1])

    one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(float)
    observed_counts = (one_hot[:-1] @ one_hot[1:].mT).sum(axis=0)
    expected_counts = exp_transitions * (alpha[:-1] @ (exp_scores * beta)[1:].mT).sum(
        axis=0
    )
    loss = (
        np.log(scales).sum()
        - (shifted * one_hot).sum()
        - (transitions * observed_counts).sum()
    )
    score_grad = ((alpha * beta - one_hot) / num_windows).astype(scores.dtype)
    return (
        loss / num_windows,
        score_grad,
        (expected_counts - observed_counts) / num_windows,
    )
