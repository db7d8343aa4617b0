"""Trees and task-local candidate generation for the chosen-path similarity join.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each node
samples on average ``1 / threshold`` MinHash positions and partitions its documents by the value at
each. Two documents at the threshold therefore share one child on average, at every depth, while
less similar documents are quickly separated.

The ``crowd`` column identifies a document's component. Documents in the same component do not need
to be compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from standledger.llm.arrays import (
    flatten_bytes,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    slice_by_size,
    concat_ranges,
    find_runs,
    label_connected_components,
)

#: Number of MinHash values per document. The sketch stores one byte of each.
SKETCH_SIZE = 128

#: A node is compared exhaustively if at most this many documents are outside its largest component.
MAX_LEAF_DOCUMENTS = 64

#: Approximate document and shingle limits for a block whose full shingle sets are compared.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 100, 500_000

#: A pair is pruned before verification if its sketch similarity is more than this many standard
#: deviations below the threshold.
_SKETCH_MARGIN = 4.5
_PAIR_BATCH_SIZE = 200_000


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized to find a pair at the threshold with ``recall``, even at ``max_depth``.

    Most pairs share a leaf at depth one or two, where the false negative rate is much lower.
    """

    threshold: float
    recall: float
    max_depth: int = 10

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("the threshold must be in (0, 1] and the recall in (0, 1)")

    @property
    def trees(self) -> int:
        extra_branch_prob, branches = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(self.max_depth):
            miss_prob = 1 - self.threshold * survival_prob
            survival_prob = 1 - miss_prob**branches * (
                1 - extra_branch_prob + extra_branch_prob * miss_prob
            )
        return (
            1
            if survival_prob == 1
            else math.ceil(math.log(1 - self.recall, 1 - survival_prob))
        )

    def branch(
        self, nodes: np.ndarray, rows: np.ndarray, minhashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the child node ids for documents ``rows`` at ``nodes``, and their parent indices."""
        node_hashes = mix(nodes)
        fanouts = (1 / self.threshold + (node_hashes >> 11) / 2**53).astype(np.int64)
        parents = lengths_to_parent_indices(fanouts)
        branch_hashes = mix(
            node_hashes[parents] + concat_ranges(0, fanouts).astype(np.uint64)
        )
        return (
            mix(
                branch_hashes
                ^ mix(minhashes[rows[parents], branch_hashes % SKETCH_SIZE])
            ).view(np.int64),
            parents,
        )

    def first_level(self, minhashes: np.ndarray) -> np.ndarray:
        """Return the first-level node ids across all trees, with one row per document."""
        rows, roots = np.divmod(np.arange(len(minhashes) * self.trees), self.trees)
        return self.branch(roots, rows, minhashes)[0].reshape(len(minhashes), -1)

    def descend(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign the members of each node to its child nodes."""
        for batch in batches:
            rows = np.arange(len(batch))
            children, parents = self.branch(
                batch["node"].to_numpy(), rows, _decode_sketches(batch)
            )
            yield batch.take(parents).set_column(0, "node", pa.array(children))

    def candidate_cells(self, members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Expand the subtrees of the given nodes and group candidate documents into cells.

        A cell id is a hash of its members, so a cell found by several trees is verified only once.
        In a cluster that exceeds the block size, a document is only paired with its best candidate.
        Each component in such a cluster is marked unresolved by a row with a null ``cell``, its id
        as ``doc_id``, the minimum size of its candidates as ``partner_size``, and the minimum
        component id among itself and its candidates as ``anchor``.
        """
        ids, sizes, components = (
            members[name].to_numpy() for name in ("doc_id", "size", "crowd")
        )
        for rows, pairs, match_counts in self._candidates(members):
            entries, pairs = np.unique(pairs, return_inverse=True)
            rows = rows[entries]
            clusters = label_connected_components(len(entries), *pairs)
            weights = np.maximum(sizes[rows], BLOCK_SHINGLES // BLOCK_DOCUMENTS)
            fits_block = np.bincount(clusters, weights)[clusters] <= BLOCK_SHINGLES
            cell_ids = np.zeros(len(rows), np.uint64)
            np.add.at(cell_ids, clusters, mix(ids[rows]))
            yield _build_cell_batch(
                cell=cell_ids.view(np.int64)[clusters[fits_block]],
                doc_id=ids[rows[fits_block]],
            )
            if (is_oversized := ~fits_block[pairs[0]]).any():
                endpoints = rows[pairs[:, is_oversized]]
                best_pairs = ids[
                    endpoints[
                        :,
                        _argmin_by_key(
                            endpoints[0], SKETCH_SIZE - match_counts[is_oversized]
                        ),
                    ]
                ]
                cell_ids = mix(best_pairs).sum(axis=0).view(np.int64)
                yield _build_cell_batch(
                    cell=np.tile(cell_ids, 2), doc_id=best_pairs.ravel()
                )
                source_components = components[endpoints].ravel()
                partners = endpoints[::-1].ravel()
                anchors = np.minimum(source_components, components[partners])
                yield _build_cell_batch(
                    doc_id=np.unique(source_components),
                    partner_size=sizes[
                        partners[_argmin_by_key(source_components, sizes[partners])]
                    ],
                    anchor=anchors[_argmin_by_key(source_components, anchors)],
                )

    def candidate_blocks(self, members: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield a cell for each pair of ``block`` values connected by a candidate document pair."""
        blocks = members["block"].to_numpy()
        for rows, pairs, _ in self._candidates(members):
            block_pairs = np.unique(np.sort(blocks[rows[pairs]], axis=0), axis=1)
            cell_ids = mix(block_pairs).sum(axis=0).view(np.int64)
            yield pa.record_batch(
                {"cell": np.tile(cell_ids, 2), "block": block_pairs.ravel()}
            )

    def _candidates(
        self, members: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield rows sorted by leaf, candidate pairs indexing into them, and sketch match counts."""
        sizes, components = (members[name].to_numpy() for name in ("size", "crowd"))
        sketches = _decode_sketches(members)
        stddev = math.sqrt(SKETCH_SIZE * self.threshold * (1 - self.threshold))
        min_matches = SKETCH_SIZE * self.threshold - _SKETCH_MARGIN * stddev
        for rows, pair_counts in self._leaves(members, sketches):
            for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
                entries = np.arange(chunk.start, chunk.stop)
                counts = pair_counts[chunk]
                pairs = np.stack(
                    [np.repeat(entries, counts), concat_ranges(entries + 1, counts)]
                )
                a, b = rows[pairs]
                smaller = np.minimum(sizes[a], sizes[b])
                larger = np.maximum(sizes[a], sizes[b])
                pairs = pairs[
                    :,
                    (components[a] != components[b])
                    & (smaller + 1 > self.threshold * larger),
                ]
                a, b = rows[pairs]
                match_counts = np.bitwise_count(
                    (sketches[a] == sketches[b]).view(np.uint64)
                ).sum(1)
                if (is_candidate := match_counts >= min_matches).any():
                    yield rows, pairs[:, is_candidate], match_counts[is_candidate]

    def _leaves(
        self, members: pa.RecordBatch, sketches: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per level, rows sorted by leaf and how many following rows to compare each with."""
        tiles, nodes, depths, components = (
            members[name].to_numpy() for name in ("tile", "node", "depth", "crowd")
        )
        rows = np.arange(len(members))
        while len(rows):
            order = np.lexsort((components[rows], nodes ^ tiles[rows]))
            rows, nodes = rows[order], nodes[order]
            starts, sizes = find_runs(nodes, tiles[rows])
            _, component_sizes = find_runs(nodes, tiles[rows], components[rows])
            component_sizes = np.repeat(component_sizes, component_sizes)
            # Sort the largest component last, since its members needn't be compared with each other.
            rows = rows[np.lexsort((component_sizes, lengths_to_parent_indices(sizes)))]
            num_outside_largest = np.repeat(
                sizes - np.maximum.reduceat(component_sizes, starts), sizes
            )
            is_leaf = (num_outside_largest <= MAX_LEAF_DOCUMENTS) | (
                depths[rows] >= self.max_depth
            )
            positions = concat_ranges(0, sizes)
            yield rows, (np.repeat(sizes, sizes) - positions - 1) * (
                is_leaf & (positions < num_outside_largest)
            )
            nodes, parents = self.branch(nodes[~is_leaf], rows[~is_leaf], sketches)
            rows, depths = rows[~is_leaf][parents], depths + 1


def _decode_sketches(members: pa.RecordBatch) -> np.ndarray:
    return flatten_bytes(members["sketch"])[0].reshape(-1, SKETCH_SIZE)


def _argmin_by_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of the minimum value for each key."""
    order = np.lexsort((values, keys))
    return order[find_runs(keys[order])[0]]


def _build_cell_batch(**columns: np.ndarray) -> pa.RecordBatch:
    nulls = pa.nulls(len(columns["doc_id"]), pa.int64())
    names = ("cell", "doc_id", "partner_size", "anchor")
    return pa.record_batch({name: columns.get(name, nulls) for name in names})
