"""Near-duplicate detection for embeddings, prefiltered by binary codes with confidence bounds.

Each vector is quantised to the signs of its randomly rotated coordinates and stored with a
correction factor: its inner product with its own code. As Gao and Long show in "RaBitQ" (2024), the
code's inner product with another vector, divided by that factor, is an unbiased estimate of their
cosine similarity with a known error bound. The exact similarity is only computed for pairs whose
upper bound reaches the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import quote
from standledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    find_runs,
    label_connected_components,
)
from standledger.llm.frames import lookup, map_groups
from standledger.llm.vectors import (
    to_matrix,
    compute_extent,
    is_valid_vector,
    l2_normalise,
)
from standledger.operators.graphs import connected_components
from standledger.sources.files import ManagedFolder, scratch_folder, working_folder


@dataclass
class Quantiser:
    """Quantises vectors to one bit per dimension, with bounds of ``confidence`` standard errors."""

    dimension: int
    confidence: float = 6.0
    seed: int = 0

    @property
    def bits(self) -> int:
        return 64 * math.ceil(self.dimension / 64)

    @cached_property
    def _rotation(self) -> np.ndarray:
        gaussian = np.random.default_rng(self.seed).normal(
            size=(self.bits, self.dimension)
        )
        return np.linalg.qr(gaussian)[0].T

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the packed code and the correction factor of each unit vector."""
        rotated = unit_vectors @ self._rotation
        return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimate(
        self, codes: np.ndarray, factors: np.ndarray, unit_vectors: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine estimates between codes (rows) and unit vectors (columns)."""
        decoded = (np.unpackbits(codes, axis=1) * 2.0 - 1) / math.sqrt(self.bits)
        corrected = (decoded / factors[:, None]).astype(np.float32)
        return corrected @ (unit_vectors @ self._rotation).T.astype(np.float32)

    def margin(self, factors: np.ndarray, threshold: float) -> np.ndarray:
        """Return how far the estimate for a matching pair may fall below ``threshold``."""
        sine = math.sqrt(1 - max(threshold, 0) ** 2)
        std_error = np.sqrt(np.maximum(1 - factors**2, 0) / (self.bits - 1)) / factors
        return self.confidence * std_error * sine + 1e-4


@dataclass(frozen=True)
class HyperplaneBands:
    """Random-hyperplane LSH banding, which avoids an all-pairs comparison in large groups.

    Uses enough bands that a pair at the threshold shares no bucket with probability at most
    ``miss``. ``row_cost`` is the cost of replicating a row to one more band, measured in
    similarity estimates.
    """

    threshold: float
    miss: float = 1e-7
    row_cost: float = 2000

    def shape(self, group_size: int) -> tuple[int, int]:
        """Return the cheapest ``(bands, hyperplanes per band)``; ``(1, 0)`` means no banding."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        costs = {(1, 0): self.row_cost + group_size}
        for planes in range(1, 48):
            if 0 < collision_prob**planes < 1:
                bands = math.ceil(
                    math.log(self.miss) / math.log1p(-(collision_prob**planes))
                )
                costs[bands, planes] = bands * (self.row_cost + group_size / 2**planes)
        return min(costs, key=costs.get)

    def buckets(
        self, unit_vectors: np.ndarray, group_sizes: np.ndarray
    ) -> pa.ListArray:
        """Return each vector's bucket in every band of its group."""
        order = np.argsort(group_sizes, stable=True)
        bucket_lists = []
        for start, count in zip(*find_runs(group_sizes[order])):
            bands, planes = self.shape(group_sizes[order[start]])
            normals = np.random.default_rng(1).normal(
                size=(unit_vectors.shape[1], bands * planes)
            )
            sign_bits = unit_vectors[order[start : start + count]] @ normals > 0
            buckets = sign_bits.reshape(count * bands, planes) @ 2 ** np.arange(planes)
            bucket_lists.append(to_list_array(buckets, np.full(count, bands)))
        return pa.concat_arrays(bucket_lists).take(np.argsort(order))


def embedding_duplicates(
    embeddings: DataFrame,
    *,
    threshold: float = 0.98,
    within: str | None = None,
    block_rows: int = 2048,
    bands: HyperplaneBands | None = None,
) -> DataFrame:
    """Link rows of ``vec_id, embedding`` whose cosine similarity is at least ``threshold``.

    Returns, for each input row, ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the smallest id in its connected component) and ``kept`` (whether the row has
    that id). With ``within``, only rows with the same non-null value in that column are compared.
    Similarity is computed in double precision. Identical vectors are deduplicated before comparison,
    links are counted in the task that finds them, and a task holds two blocks of ``block_rows``.

    Rows with a null id or a null, zero or non-finite vector are never linked. Shorter vectors are
    zero-padded. Duplicate rows count separately and are linked to each other.
    """
    if not -1 <= threshold < 1:
        raise ValueError("the threshold must be at least -1 and below 1")
    spark = embeddings.sparkSession
    label = F.col(quote(within)) if within else F.lit(0)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.when(is_valid_vector(), label).alias("label"),
        "embedding",
    )
    with scratch_folder(spark, "embedding-duplicates") as work_dir:
        distinct = rows.where("label IS NOT NULL").groupBy("label", "embedding")
        distinct = distinct.agg(
            F.min("vec_id").alias("first_id"), F.count("*").alias("copies")
        )
        distinct = distinct.withColumn("number", F.monotonically_increasing_id())
        distinct = work_dir.keep("distinct", distinct)
        quantiser = Quantiser(compute_extent(distinct).dimension)
        encoded = work_dir.keep(
            "coded",
            _encode(distinct, quantiser, bands or HyperplaneBands(threshold), work_dir),
        )
        compare = partial(_compare_tiles, quantiser=quantiser, threshold=threshold)
        tiles = _build_tiles(encoded, block_rows, work_dir)
        schema = "number long, links long, a long, b long"
        matches = work_dir.keep(
            "found", map_groups(tiles, "tile", ["side", "number"], compare, schema)
        )

        link_counts = matches.groupBy("number").agg(F.sum("links").alias("links"))
        linked = distinct.join(link_counts, "number", "left").selectExpr(
            "label",
            "embedding",
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
        linked = work_dir.keep("linked", linked.where("n_links > 0"))
        row_bytes = 8 * quantiser.dimension + 256
        rows = lookup(
            rows,
            linked,
            ["label", "embedding"],
            spread_by="vec_id",
            row_bytes=row_bytes,
        )
        rows = work_dir.keep("rows", rows.select("vec_id", "first_id", "n_links"))
        edges = matches.select("a", "b").union(rows.select("vec_id", "first_id"))
        components = connected_components(edges).withColumnRenamed("node", "vec_id")
        result = lookup(rows, components, ["vec_id"], spread_by="first_id").selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
            "root IS NULL AS kept",
        )
        return working_folder(spark, "embedding-duplicates").keep("groups", result)


def _encode(
    distinct: DataFrame,
    quantiser: Quantiser,
    bands: HyperplaneBands,
    work_dir: ManagedFolder,
) -> DataFrame:
    @F.arrow_udf("code binary, factor double, buckets array<long>")
    def encode(embeddings: pa.Array, group_sizes: pa.Array) -> pa.Array:
        unit_vectors = l2_normalise(to_matrix(embeddings, quantiser.dimension))
        codes, factors = quantiser.encode(unit_vectors)
        columns = {
            "code": to_binary_array(codes.ravel(), np.full(len(codes), codes.shape[1])),
            "factor": factors,
            "buckets": bands.buckets(unit_vectors, group_sizes.to_numpy()),
        }
        return pa.record_batch(columns).to_struct_array()

    label_counts = work_dir.keep("group-sizes", distinct.groupBy("label").count())
    with_counts = lookup(
        distinct, label_counts, ["label"], spread_by="number", row_bytes=256
    )
    encoded = with_counts.withColumn("coded", encode("embedding", "count"))
    return encoded.select(*distinct.columns, "coded.*")


def _build_tiles(
    encoded: DataFrame, block_rows: int, work_dir: ManagedFolder
) -> DataFrame:
    """Split buckets into blocks and build tiles of one block (side 0) or two (sides 1 and 2)."""
    banded = encoded.selectExpr("*", "posexplode(buckets) AS (band, value)")
    banded = banded.withColumn("bucket", F.xxhash64("label", "band", "value"))
    block_counts = banded.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    block_counts = work_dir.keep("blocks", block_counts.where("blocks > 1"))
    paired = lookup(banded, block_counts, ["bucket"], spread_by="number").selectExpr(
        "*",
        "pmod(xxhash64(number), coalesce(blocks, 1)) AS own",
        "explode(sequence(0, coalesce(blocks, 1) - 1)) AS other",
    )
    return paired.selectExpr(
        "xxhash64(bucket, least(own, other), greatest(own, other)) AS tile",
        "CASE WHEN own = other THEN 0 WHEN own < other THEN 1 ELSE 2 END AS side",
        "slice(buckets, 1, band) AS earlier",
        *encoded.drop("label", "buckets").columns,
    )


def _compare_tiles(
    batch: pa.RecordBatch, quantiser: Quantiser, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Count each vector's links per tile and emit just enough edges to preserve connectivity."""
    sides, ids, copies, factors = (
        batch[name].to_numpy() for name in ("side", "first_id", "copies", "factor")
    )
    unit_vectors = l2_normalise(to_matrix(batch["embedding"], quantiser.dimension))
    codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
    cutoffs = (threshold - quantiser.margin(factors, threshold)).astype(np.float32)
    link_counts = np.zeros(len(batch), np.int64)
    labels = np.arange(len(batch))
    for start, count in zip(*find_runs(batch["tile"].to_numpy())):
        rows = np.arange(start, start + count)
        left = rows[sides[rows] != 2]
        right = rows[sides[rows] != 1]
        candidates = (
            quantiser.estimate(codes[left], factors[left], unit_vectors[right])
            >= cutoffs[left, None]
        )
        candidates &= left[:, None] < right
        row_mask = candidates.any(axis=1)
        col_mask = candidates.any(axis=0)
        left = left[row_mask]
        right = right[col_mask]
        candidates = candidates[row_mask][:, col_mask]
        # Skip pairs that collided in an earlier band, so each pair is counted once.
        earlier_buckets = batch["earlier"][start : start + count].flatten().to_numpy()
        for buckets in earlier_buckets.reshape(count, -1).T:
            candidates &= buckets[left - start, None] != buckets[right - start]
        adjacency = candidates & (
            unit_vectors[left] @ unit_vectors[right].T >= threshold
        )
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        labels[rows] = start + _connect(count, left - start, right - start, adjacency)
    columns = {
        "number": batch["number"],
        "links": link_counts,
        "a": ids,
        "b": ids[labels],
    }
    yield pa.record_batch(columns).filter(link_counts > 0)


def _connect(
    n_nodes: int, left: np.ndarray, right: np.ndarray, adjacency: np.ndarray
) -> np.ndarray:
    """Label connected components, using only one edge per matrix row and column in each pass."""
    labels = np.arange(n_nodes)
    while (adjacency := adjacency & (labels[left, None] != labels[right])).any():
        row_mask = adjacency.any(axis=1)
        col_mask = adjacency.any(axis=0)
        src = np.concatenate([left[row_mask], left[adjacency.argmax(axis=0)[col_mask]]])
        dst = np.concatenate(
            [right[adjacency.argmax(axis=1)[row_mask]], right[col_mask]]
        )
        labels = label_connected_components(n_nodes, labels[src], labels[dst])[labels]
    return labels
