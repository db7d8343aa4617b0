"""Pack tokenized documents into fixed-capacity training sequences.

Each corpus shard streams through one packer, which implements bounded-space best fit from Csirik
and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than First" (2001).
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from standledger.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from standledger.llm.tokens import Encoder
from standledger.llm.workers import coalesce_batches, map_batches, release_memory
from standledger.sources.files import ClusterPath

SEQUENCE_CAPACITY = 2048
MAX_OPEN_BINS = 1024

#: Every shard ends with some partially filled sequences, so larger shards waste less space.
LOTS_PER_SHARD = 32

_CHUNK_BYTES = 3_500_000


class BestFitPacker:
    """An online bin packer that keeps at most ``open_bins`` bins open.

    Bit ``f`` of a bitmask is set when some open bin has exactly ``f`` free slots. The best fit for
    a length is the lowest set bit at or above it, and the fullest bin is the lowest set bit of all.
    """

    def __init__(self, capacity: int, open_bins: int):
        self.capacity = capacity
        self.open_bins = open_bins
        self.opened = self.still_open = 0
        self._free_spaces = 0
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place the next item and return its bin and offset.

        If opening a new bin would exceed ``open_bins``, the fullest bin is closed first.
        """
        if not 0 <= length <= self.capacity:
            raise ValueError(
                f"a piece of {length} tokens doesn't fit into {self.capacity}"
            )
        if self._free_spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self.still_open == self.open_bins and length < self.capacity:
                self._take_tightest(0)
            bin_id, free_space = self.opened, self.capacity
            self.opened += 1
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.still_open += 1
        return bin_id, self.capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._free_spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._free_spaces ^= 1 << free_space
        self.still_open -= 1
        return bin_id, free_space


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split only documents that exceed the capacity.

    Returns ``doc_id, piece, start, length, ids``, with ids encoded as little-endian uint32. A long
    document's first piece holds the remainder and all others are full. A null or empty text yields
    only ``end_id``. Every row is processed, including duplicates and rows with a null id.
    """
    spark = documents.sparkSession
    definition = ClusterPath(spark, tokenizer_file).read_text()
    broadcast = spark.sparkContext.broadcast({"definition": definition})

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, which preserves the encoder's word cache.
        encoder = broadcast.value.setdefault(
            "encoder", Encoder(broadcast.value["definition"])
        )
        for batch in coalesce_batches(batches, _CHUNK_BYTES):
            ids, token_counts = encoder.encode(batch["text"].fill_null(""))
            ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id).astype(
                "<u4"
            )
            piece_counts = token_counts // capacity + 1
            doc_idx = lengths_to_parent_indices(piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            first_lengths = (token_counts % capacity + 1)[doc_idx]
            lengths = np.where(piece_idx == 0, first_lengths, capacity)
            columns = {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": piece_idx.astype(np.int32),
                "start": first_lengths + piece_idx * capacity - lengths,
                "length": lengths,
                "ids": to_binary_array(ids, lengths),
            }
            yield pa.record_batch(columns)
            release_memory()

    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    estimated_rows: int,
    *,
    capacity: int = SEQUENCE_CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
) -> DataFrame:
    """Assign each ``doc_id, piece, length`` row a ``sequence_id`` and an ``offset`` within it.

    ``estimated_rows`` is the approximate row count; the document count is close enough. Rows are
    hashed into buckets (lots) of about ``open_bins`` rows, which shuffles the corpus and is
    deterministic across retries. Each packer processes one bucket at a time, longest pieces first,
    so that short pieces can fill the gaps. Existing ``sequence_id`` and ``offset`` columns are
    replaced and others pass through. Duplicates are all packed, and empty input gives no sequences.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    num_buckets = max(1, estimated_rows // open_bins)
    num_shards = math.ceil(num_buckets / LOTS_PER_SHARD)
    row_hash = F.xxhash64("doc_id", "piece", "length")
    bucket = F.pmod(row_hash, F.lit(num_buckets))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = None
        for batch in batches:
            placements = np.empty((2, len(batch)), np.int64)
            items = zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            for row, (shard, length) in enumerate(items):
                if shard != current_shard:
                    current_shard = shard
                    packer = BestFitPacker(capacity, open_bins)
                bin_id, offset = packer.place(length)
                placements[:, row] = bin_id * num_shards + shard, offset
            yield pa.record_batch([*batch.columns[:-1], *placements], schema.names)

    # Each shard is identified by the id of its first sequence.
    sharded = pieces.withColumn("sequence_id", bucket % num_shards).repartition(
        "sequence_id"
    )
    ordered = sharded.sortWithinPartitions(
        "sequence_id", bucket, F.desc("length"), row_hash
    )
    return map_batches(ordered, pack_batches, schema)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id, ids, doc_ids, offsets`` for a data loader."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
