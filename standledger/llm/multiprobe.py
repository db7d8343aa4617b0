"""Multi-probe locality-sensitive hashing (LSH) with Gaussian (2-stable) projections.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions" (2004), and
Lv et al., "Multi-Probe LSH" (2007). Rows are augmented with one extra coordinate that puts them on
the unit sphere, which reduces maximum inner product search to nearest neighbour search.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from standledger.llm.arrays import mix
from standledger.llm.vectors import Extent, l2_normalise

MAX_PROBES, MAX_FUNCTIONS = 256, 40

#: Slot width as a multiple of the distance between neighbours.
_WIDTH_IN_DISTANCES = 3.0

#: Beyond a table's first few probes, each costs about as much as scoring this many candidates.
_FREE_PROBES, _PROBE_COST = 32, 100


@dataclass(frozen=True)
class HashTables:
    """LSH tables that each quantise ``functions`` random projections into slots of ``width``.

    With no hash functions there is a single bucket, so the search is exact.
    """

    extent: Extent
    tables: int = 1
    functions: int = 0
    width: float = 1.0
    probes: int = 1

    def buckets(self, rows: np.ndarray) -> np.ndarray:
        """Return the bucket of each row in each table, with shape ``(rows, tables, 1)``."""
        return self._home(np.floor(self._project(_augment_rows(rows, self.extent))))

    def probe_sequence(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets to probe, most likely first, with shape ``(queries, tables, probes)``.

        Each probe shifts some projections to an adjacent slot. Its probability of containing a
        neighbour decreases with the sum of squared distances from the query to the slot
        boundaries crossed.
        """
        positions = self._project(_augment_queries(queries))
        slots = np.floor(positions)
        buckets = self._home(slots)
        costs = np.zeros(buckets.shape)
        for function_index, stride in enumerate(self._strides()):
            offset = (positions - slots)[..., function_index, None]
            costs = np.concatenate(
                [costs, costs + offset**2, costs + (1 - offset) ** 2], axis=2
            )
            buckets = np.concatenate(
                [buckets, buckets - stride, buckets + stride], axis=2
            )
            best = np.argsort(costs, axis=2, stable=True)[..., : self.probes]
            costs, buckets = (
                np.take_along_axis(array, best, 2) for array in (costs, buckets)
            )
        return buckets

    def _project(self, points: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        n_projections = self.tables * self.functions
        positions = (
            points @ rng.normal(size=(points.shape[1], n_projections)) / self.width
        )
        return (positions + rng.random(n_projections)).reshape(
            len(points), self.tables, self.functions
        )

    def _strides(self) -> np.ndarray:
        return mix(np.arange(self.functions)).view(np.int64)

    def _home(self, slots: np.ndarray) -> np.ndarray:
        return (slots.astype(np.int64) @ self._strides())[..., None]


def tune_hash_tables(
    extent: Extent,
    n_tables: int,
    target_recall: float,
    queries: np.ndarray,
    neighbours: np.ndarray,
    sample: np.ndarray,
) -> HashTables:
    """Return the cheapest table configuration that reaches ``target_recall``.

    ``queries`` and ``neighbours`` are aligned, with one row per (query, true neighbour) pair.
    ``sample`` contains random rows, used to estimate bucket occupancy.
    """
    if not len(queries):
        return HashTables(extent)
    distances = np.linalg.norm(
        _augment_queries(queries) - _augment_rows(neighbours, extent), axis=1
    )
    width = _WIDTH_IN_DISTANCES * max(np.quantile(distances, 0.9), 1e-3)
    queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
    best = HashTables(extent)
    best_cost = np.inf
    selectivity = 1.0
    for n_functions in range(1, MAX_FUNCTIONS + 1):
        trial = HashTables(extent, n_tables, n_functions, width, MAX_PROBES)
        probe_sequence = trial.probe_sequence(queries)
        hits = (probe_sequence[query_indices] == trial.buckets(neighbours)).any(axis=1)
        cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        if cumulative_recall[-1] < target_recall:
            break
        n_probes = int(np.argmax(cumulative_recall >= target_recall)) + 1
        mean_candidates = _mean_candidate_count(
            probe_sequence[..., :n_probes], trial.buckets(sample)
        )
        # Once buckets are too small to measure from the sample, assume each function halves them.
        selectivity = mean_candidates / (n_tables * len(sample)) or selectivity / 2
        cost = _PROBE_COST * max(n_probes, _FREE_PROBES) + extent.rows * selectivity
        if cost < best_cost:
            best = replace(trial, probes=n_probes)
            best_cost = cost
    return best


def _mean_candidate_count(probe_sequence: np.ndarray, buckets: np.ndarray) -> float:
    """Return the mean number of candidate rows per query, summed over all tables."""
    total = 0
    for table in range(buckets.shape[1]):
        indexed = np.sort(buckets[:, table, 0])
        probed = probe_sequence[:, table]
        total += (
            np.searchsorted(indexed, probed, "right") - np.searchsorted(indexed, probed)
        ).sum()
    return total / len(probe_sequence)


def _augment_rows(rows: np.ndarray, extent: Extent) -> np.ndarray:
    scaled = rows / extent.largest_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack([l2_normalise(queries), np.zeros(len(queries))])
