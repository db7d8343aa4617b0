"""Approximate nearest neighbour search by inner product, using multiprobe hash tables.

Each row is hashed to one bucket per table, and buckets are partitioned into cells. Each query is
replicated to the cells of the buckets it probes, where candidates are scored exactly; the top
results from all tables are then merged. An oversized cell is split into row and query blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.llm.arrays import (
    to_list_array,
    mix,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from standledger.llm.frames import lookup, map_groups, sample_at_most
from standledger.llm.multiprobe import HashTables, tune_hash_tables
from standledger.llm.vectors import to_matrix, compute_extent, is_valid_vector
from standledger.sources.files import scratch_folder, working_folder

#: Approximate number of rows, and of queries, that one task compares at a time.
BLOCK_ROWS = 8192

_CHUNK_SIZE = 256


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    tables: int = 8,
    recall: float = 0.97,
    sample_queries: int = 128,
    sample_rows: int = 2048,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` rows by inner product among the buckets that each query probes.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id, score``, with
    exact scores and ties broken by the smaller id. The tables are tuned to reach ``recall`` against
    a brute-force search for ``sample_queries`` queries, with cost estimated on ``sample_rows``
    rows. A query with fewer than ``k`` results falls back to exact search.

    A query never matches its own id, and rows with the same id are deduplicated to their best
    score. Rows with a null id and vectors that are null, zero or not finite are ignored. Shorter
    vectors are padded with zeros.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    exact_index = _build_single_bucket_index(vectors, queries)
    search = partial(_search, vectors, k=k, block_rows=block_rows)

    query_sample = sample_at_most(queries, sample_queries, by="vec_id")
    ground_truth = search(query_sample, exact_index).join(
        query_sample.toDF("query_id", "query"), "query_id"
    )
    pairs = vectors.join(F.broadcast(ground_truth), "vec_id").dropDuplicates(
        ["query_id", "vec_id"]
    )
    vector_sample = sample_at_most(vectors, sample_rows, by="vec_id").toArrow()[
        "embedding"
    ]
    columns = [*pairs.select("query", "embedding").toArrow().columns, vector_sample]
    matrices = [to_matrix(column, exact_index.extent.dimension) for column in columns]
    results = search(
        queries, tune_hash_tables(exact_index.extent, tables, recall, *matrices)
    )

    complete_ids = results.where(F.col("rank") == k).selectExpr("query_id AS vec_id")
    incomplete = queries.join(complete_ids, "vec_id", "left_anti")
    if incomplete.isEmpty():
        return results
    return results.join(complete_ids.toDF("query_id"), "query_id", "left_semi").union(
        search(incomplete, exact_index)
    )


def find_exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Like ``find_nearest_neighbours``, but compare each query block to all rows by brute force."""
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    return _search(
        vectors,
        queries,
        _build_single_bucket_index(vectors, queries),
        k=k,
        block_rows=BLOCK_ROWS,
    )


def measure_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of true neighbours that were found, or 1 if there are none to find."""
    total = ground_truth.count()
    return (
        ground_truth.join(results, ["query_id", "vec_id"], "left_semi").count() / total
        if total
        else 1.0
    )


def _filter_valid_vectors(table: DataFrame) -> DataFrame:
    return table.where(is_valid_vector()).selectExpr(
        "bigint(vec_id) AS vec_id", "embedding"
    )


def _build_single_bucket_index(vectors: DataFrame, queries: DataFrame) -> HashTables:
    extent = compute_extent(vectors)
    dimension = max(extent.dimension, compute_extent(queries).dimension)
    return HashTables(extent._replace(dimension=dimension))


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    index: HashTables,
    *,
    k: int,
    block_rows: int,
) -> DataFrame:
    spark = vectors.sparkSession
    num_cells = max(1, math.ceil(index.extent.rows / (0.75 * block_rows)))
    row_entries = _assign_to_cells(vectors, index.buckets, index, num_cells).withColumn(
        "is_query", F.lit(False)
    )
    query_entries = _assign_to_cells(
        queries, index.probe_sequence, index, num_cells
    ).withColumn("is_query", F.lit(True))
    with scratch_folder(spark, "neighbours") as work_dir:
        entries = work_dir.keep("entries", row_entries.unionByName(query_entries))
        is_query = F.col("is_query")
        block_counts = entries.groupBy("cell").agg(
            F.ceil(F.count_if(~is_query) / block_rows).alias("row_blocks"),
            F.ceil(F.count_if(is_query) / block_rows).alias("query_blocks"),
        )
        block_counts = work_dir.keep(
            "blocks", block_counts.where("row_blocks > 0 AND query_blocks > 0")
        )
        paired = lookup(
            entries, block_counts, ["cell"], spread_by="vec_id", how="inner"
        ).selectExpr(
            "*",
            "pmod(xxhash64(vec_id), if(is_query, query_blocks, row_blocks)) AS own",
            "explode(sequence(0, if(is_query, row_blocks, query_blocks) - 1)) AS other",
        )
        tiles = paired.selectExpr(
            "xxhash64(cell, if(is_query, own, other), if(is_query, other, own)) AS tile",
            *entries.drop("cell").columns,
        )
        score_tiles = partial(_score_tiles, index=index, k=k)
        top_k_schema = "query_id long, vec_ids array<long>, scores array<double>"
        tile_top_k = map_groups(
            tiles, "tile", ["is_query", "vec_id"], score_tiles, top_k_schema
        )
        merged = (
            tile_top_k.repartition("query_id")
            .sortWithinPartitions("query_id")
            .mapInArrow(
                partial(_merge_top_k, k=k),
                "query_id long, rank int, vec_id long, score double",
            )
        )
        return working_folder(spark, "neighbours").keep("found", merged)


def _assign_to_cells(
    table: DataFrame,
    get_buckets: Callable[[np.ndarray], np.ndarray],
    index: HashTables,
    num_cells: int,
) -> DataFrame:
    """Replicate each vector to every cell containing any of its buckets, listing those buckets."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for input_batch in batches:
            for start in range(0, len(input_batch), _CHUNK_SIZE):
                batch = input_batch[start : start + _CHUNK_SIZE]
                buckets = get_buckets(
                    to_matrix(batch["embedding"], index.extent.dimension)
                )
                row_idx, table_idx, _ = np.indices(buckets.shape).reshape(3, -1)
                cell_ids = (mix(buckets.ravel()) % num_cells).astype(
                    np.int64
                ) + table_idx * num_cells
                order = np.lexsort((cell_ids, row_idx))
                starts, counts = find_runs(row_idx[order], cell_ids[order])
                yield (
                    batch.take(row_idx[order[starts]])
                    .append_column("cell", pa.array(cell_ids[order[starts]]))
                    .append_column(
                        "buckets", to_list_array(buckets.ravel()[order], counts)
                    )
                )

    embedding_type = table.schema["embedding"].dataType.simpleString()
    return table.mapInArrow(
        assign_cells,
        f"vec_id long, embedding {embedding_type}, cell long, buckets array<long>",
    )


def _score_tiles(
    batch: pa.RecordBatch, index: HashTables, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` rows for each query in a tile, among the buckets that it probes."""
    for start, count in zip(*find_runs(batch["tile"].to_numpy())):
        tile = batch[start : start + count]
        rows = tile.filter(pc.invert(tile["is_query"]))
        queries = tile.filter(tile["is_query"])
        if not (len(rows) and len(queries)):
            continue
        ids, matrix, buckets = _sort_by_bucket(rows, index.extent.dimension, k)
        for chunk_start in range(0, len(queries), _CHUNK_SIZE):
            chunk = queries[chunk_start : chunk_start + _CHUNK_SIZE]
            query_ids = chunk["vec_id"].to_numpy()
            query_matrix = to_matrix(chunk["embedding"], index.extent.dimension)
            scores = _score_probed_rows(query_matrix, chunk["buckets"], matrix, buckets)
            scores[query_ids[:, None] == ids] = -np.inf
            # Rounding in a matrix product varies by position. Rescore all candidates within the
            # tolerance of the top k in a fixed summation order, so that equal vectors tie exactly.
            tolerance = (
                1e-12 * index.extent.largest_norm * np.abs(query_matrix).sum(axis=1)
            )
            num_candidates = min(k + len(ids) - len(np.unique(ids)), len(ids))
            cutoff = (
                np.partition(scores, -num_candidates, axis=1)[:, -num_candidates]
                - tolerance
            )
            hit_queries, hit_rows = np.nonzero(scores > cutoff[:, None])
            exact_scores = np.zeros(len(hit_rows))
            for query_values, row_values in zip(query_matrix.T, matrix.T):
                exact_scores += query_values[hit_queries] * row_values[hit_rows]
            hit_queries, _, top_ids, exact_scores = _select_top_k(
                query_ids[hit_queries], ids[hit_rows], exact_scores, k
            )
            starts, counts = find_runs(hit_queries)
            columns = [
                hit_queries[starts],
                to_list_array(top_ids, counts),
                to_list_array(exact_scores, counts),
            ]
            yield pa.record_batch(columns, ["query_id", "vec_ids", "scores"])


def _sort_by_bucket(
    rows: pa.RecordBatch, dimension: int, k: int
) -> tuple[np.ndarray, ...]:
    """Return ids, vectors and buckets, sorted by bucket.

    Among equal vectors only the ``k + 1`` smallest ids are kept, as no others can reach the top k.
    """
    ids = rows["vec_id"].to_numpy()
    matrix = to_matrix(rows["embedding"], dimension)
    _, vector_groups = np.unique(
        matrix.view(f"V{matrix.strides[0]}").ravel(), return_inverse=True
    )
    order = np.lexsort((ids, vector_groups))
    order = order[find_runs(vector_groups[order], ids[order])[0]]
    order = order[concat_ranges(0, find_runs(vector_groups[order])[1]) <= k]
    buckets = rows["buckets"].flatten().to_numpy()
    order = order[np.argsort(buckets[order], stable=True)]
    return ids[order], matrix[order], buckets[order]


def _score_probed_rows(
    query_matrix: np.ndarray,
    probes: pa.ListArray,
    matrix: np.ndarray,
    buckets: np.ndarray,
) -> np.ndarray:
    """Compute query-by-row inner products, with ``-inf`` where the row's bucket isn't probed."""
    scores = np.full((len(query_matrix), len(matrix)), -np.inf)
    probed_buckets = probes.flatten().to_numpy()
    order = np.argsort(probed_buckets)
    query_idx = lengths_to_parent_indices(pc.list_value_length(probes).to_numpy())[
        order
    ]
    starts, counts = find_runs(probed_buckets[order])
    distinct_buckets = probed_buckets[order[starts]]
    lows = np.searchsorted(buckets, distinct_buckets)
    highs = np.searchsorted(buckets, distinct_buckets, "right")
    for start, count, low, high in zip(starts, counts, lows, highs):
        bucket_queries = query_idx[start : start + count]
        scores[bucket_queries, low:high] = (
            query_matrix[bucket_queries] @ matrix[low:high].T
        )
    return scores


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    """Return the query id, rank, id and score of each query's top ``k`` distinct ids, in order."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[find_runs(query_ids[order], ids[order])[0]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    ranks = concat_ranges(1, find_runs(query_ids[order])[1]).astype(np.int32)
    order = order[ranks <= k]
    return [query_ids[order], ranks[ranks <= k], ids[order], scores[order]]


def _merge_top_k(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge top-k lists sorted by query, buffering only the last query's running top ``k``."""
    names, pending = ["query_id", "rank", "vec_id", "score"], None
    for batch in batches:
        counts = pc.list_value_length(batch["vec_ids"]).to_numpy()
        columns = [np.repeat(batch["query_id"].to_numpy(), counts)]
        columns += [batch[name].flatten().to_numpy() for name in ("vec_ids", "scores")]
        if pending is not None:
            columns = [
                np.concatenate(arrays)
                for arrays in zip(pending.drop_columns("rank"), columns)
            ]
        top_k = pa.record_batch(_select_top_k(*columns, k), names)
        last_query_start = len(top_k) - top_k["rank"][-1].as_py()
        yield top_k[:last_query_start]
        pending = top_k[last_query_start:]
    if pending is not None:
        yield pending
