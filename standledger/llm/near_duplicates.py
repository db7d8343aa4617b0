"""Near-duplicate detection using a chosen-path set similarity join over word shingles.

1. Compute MinHash signatures in one scan and deduplicate documents with identical shingle sets.
2. Verify dense clusters of near-duplicates, which branching would never split, block by block.
   Their members are then only compared with documents outside their cluster (the ``crowd`` column).
3. Partition the documents with the ``chosen_path`` trees. Spark splits nodes that are too large
   for one task; tasks finish the recursion and compare all pairs of sketches in each leaf.
4. Re-read only the candidate documents and verify them on their full shingle sets. In a large
   candidate cluster, each document is first compared with only its most likely match.
5. Prune documents in those clusters that share too few shingles to match. Assign the rest to
   blocks, and verify each pair of blocks that contains a candidate pair once.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import aggregate, union_all
from standledger.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    reduce_segments,
    find_runs,
    label_connected_components,
)
from standledger.llm.chosen_path import (
    BLOCK_DOCUMENTS,
    BLOCK_SHINGLES,
    SKETCH_SIZE,
    ChosenPathForest,
)
from standledger.llm.frames import lookup, map_groups
from standledger.llm.shingles import (
    compute_minhashes,
    compute_intersection_sizes,
    compute_shingle_sets,
)
from standledger.llm.text import iter_text_chunks, apply_text_udf
from standledger.llm.workers import map_batches
from standledger.operators.graphs import connected_components
from standledger.sources.files import ManagedFolder, scratch_folder, working_folder

#: At least CROWD_DOCUMENTS documents sharing one of these long paths form a dense cluster.
CROWD_PATHS = 12
CROWD_PATH_LENGTH = 6
CROWD_DOCUMENTS = 32

#: A shingle is rare if it occurs in at most this many documents of the large clusters.
MAX_RARE_DOC_FREQUENCY = 16

_CELL_SCHEMA = "cell long, doc_id long, partner_size long, anchor long"


def near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.99,
    task_documents: int = 4096,
) -> DataFrame:
    """Group documents into connected components of pairs with Jaccard similarity >= ``threshold``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept``
    (whether that is the row's own id) for each row. Every match is verified on the full shingle
    sets, and the hardest matches are found with a probability of about ``recall``. Each task
    processes about ``task_documents`` documents of one node.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with too few words is one
    shingle; a null or blank text has none and matches nothing. Rows with the same id are treated as
    one document, with all their matches combined. A row with a null id is kept, with no component.
    """
    forest = ChosenPathForest(threshold, recall)
    spark = documents.sparkSession
    texts = documents.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    verify = partial(_confirm, texts, width=shingle_words, threshold=threshold)
    with scratch_folder(spark, "near-duplicates") as work_dir:
        signature_structs = texts.select(
            "doc_id", _compute_signature(forest, shingle_words).alias("signature")
        )
        signatures = work_dir.keep(
            "signatures", signature_structs.select("doc_id", "signature.*")
        )
        exact_duplicates = work_dir.keep("copies", _copies(signatures, work_dir))
        deduplicated = lookup(
            signatures.where("size > 0 AND doc_id IS NOT NULL"),
            exact_duplicates,
            ["doc_id", "fingerprint"],
            spread_by="doc_id",
            how="left_anti",
        )
        cluster_edges = work_dir.keep(
            "crowd-links", verify(_build_component_cells(deduplicated, work_dir))
        )
        dense_clusters = connected_components(cluster_edges)
        clustered = _with_component_ids(deduplicated, dense_clusters)
        tiles = _split_large_nodes(clustered, forest, task_documents, work_dir)
        cells = map_groups(
            tiles, "tile", ["doc_id"], forest.candidate_cells, _CELL_SCHEMA
        )
        min_aggs = {name: f"min({name})" for name in ("partner_size", "anchor")}
        cells = work_dir.keep("cells", aggregate(cells, ["cell", "doc_id"], **min_aggs))
        edges = [
            verify(cells.where("cell IS NOT NULL").drop(*min_aggs)),
            dense_clusters.toDF("a", "b"),
            exact_duplicates.selectExpr("doc_id AS a", "original AS b"),
        ]
        components = connected_components(union_all(edges))

        unresolved = cells.where("cell IS NULL").selectExpr(
            "doc_id AS crowd", *min_aggs
        )
        if not unresolved.isEmpty():
            candidates = lookup(
                clustered, unresolved, ["crowd"], spread_by="doc_id", how="inner"
            )
            candidates = work_dir.keep(
                "rivals", _with_component_ids(candidates.drop("crowd"), components)
            )
            candidates = _filter_by_overlap_bound(
                candidates, texts, shingle_words, threshold, work_dir
            )
            cells = _build_candidate_cells(
                candidates,
                forest,
                task_documents,
                ManagedFolder(work_dir.path, "blocks"),
            )
            extra_edges = work_dir.keep("late-links", verify(cells))
            if not extra_edges.isEmpty():
                components = connected_components(extra_edges.union(components))
        components = components.withColumnRenamed("node", "doc_id")
        result = lookup(
            signatures, components, ["doc_id"], spread_by="fingerprint"
        ).selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "root IS NULL AS kept",
        )
        return working_folder(spark, "near-duplicates").keep("groups", result)


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """Keep one row, with all its columns, per component found by ``near_duplicates``.

    The row with the component's smallest id is kept, with ties broken by the text that sorts
    first. All rows with a null id are kept.
    """
    components = near_duplicates(documents, **options).where("doc_id IS NOT NULL")
    duplicate_ids = (
        components.groupBy("doc_id", "kept").count().where("NOT kept OR count > 1")
    )
    duplicate_ids = working_folder(documents.sparkSession, "near-duplicates").keep(
        "doubtful", duplicate_ids
    )

    def filter_by_ids(how: str, ids: DataFrame) -> DataFrame:
        filtered = lookup(
            documents, ids.select("doc_id"), ["doc_id"], spread_by="text", how=how
        )
        return filtered.to(documents.schema)

    unique_rows = filter_by_ids("left_anti", duplicate_ids)
    if duplicate_ids.where("kept").isEmpty():
        return unique_rows
    first_row = F.min_by(
        F.struct("*"), F.struct("text", F.to_json(F.struct("*")))
    ).alias("row")
    deduplicated = (
        filter_by_ids("left_semi", duplicate_ids.where("kept"))
        .groupBy("doc_id")
        .agg(first_row)
    )
    return unique_rows.unionByName(deduplicated.select("row.*"))


def _compute_signature(forest: ChosenPathForest, width: int) -> Column:
    def compute_signatures(texts: pa.StringArray) -> dict:
        shingles, sizes = compute_shingle_sets(texts, width)
        minhashes = compute_minhashes(shingles, sizes, SKETCH_SIZE)
        paths = minhashes[:, : CROWD_PATHS * CROWD_PATH_LENGTH].reshape(
            len(texts), CROWD_PATHS, -1
        )

        def flatten_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return matrix.ravel(), np.full(len(texts), matrix.shape[1])

        return {
            "size": sizes,
            "fingerprint": _compute_fingerprints(shingles, sizes),
            "sketch": to_binary_array(*flatten_rows(minhashes.astype(np.uint8))),
            "nodes": to_list_array(*flatten_rows(forest.first_level(minhashes))),
            "paths": to_list_array(*flatten_rows(paths.sum(axis=2).view(np.int64))),
        }

    schema = "size long, fingerprint binary, sketch binary, nodes array<long>, paths array<long>"
    return apply_text_udf(compute_signatures, schema)


def _compute_fingerprints(shingles: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    halves = [
        reduce_segments(np.add, mix(values), sizes) for values in (shingles, ~shingles)
    ]
    return to_binary_array(np.stack(halves, axis=1).ravel(), np.full(len(sizes), 2))


def _copies(signatures: DataFrame, work_dir: ManagedFolder) -> DataFrame:
    """Return documents whose 128-bit shingle set fingerprint matches a lower-id ``original``."""
    fingerprints = signatures.where("size > 0").select("doc_id", "fingerprint")
    duplicated = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicated = work_dir.keep(
        "shared-sets", duplicated.where("original < last").drop("last")
    )
    matched = lookup(
        fingerprints, duplicated, ["fingerprint"], spread_by="doc_id", how="inner"
    )
    return matched.where("doc_id > original")


def _build_component_cells(signatures: DataFrame, work_dir: ManagedFolder) -> DataFrame:
    """Assign dense cluster members to blocks on their two most common paths, so blocks overlap."""
    doc_paths = signatures.selectExpr("doc_id", "size", "explode(paths) AS path")
    frequent_paths = doc_paths.groupBy("path").agg(
        F.count("*").alias("walkers"), _required_block_count()
    )
    frequent_paths = work_dir.keep(
        "busy-paths", frequent_paths.where(F.col("walkers") >= CROWD_DOCUMENTS)
    )
    cell = F.xxhash64("path", F.pmod(F.xxhash64("doc_id", "path"), "blocks")).alias(
        "cell"
    )
    ranked_cells = F.sort_array(
        F.collect_set(F.struct("walkers", "path", cell)), asc=False
    )
    cells = (
        lookup(doc_paths, frequent_paths, ["path"], spread_by="doc_id", how="inner")
        .groupBy("doc_id")
        .agg(F.slice(ranked_cells, 1, 2).alias("choices"))
    )
    return work_dir.keep(
        "crowd-cells", cells.selectExpr("explode(choices.cell) AS cell", "doc_id")
    )


def _required_block_count() -> Column:
    load = F.greatest(F.col("size") / BLOCK_SHINGLES, F.lit(1 / BLOCK_DOCUMENTS))
    return F.ceil(F.sum(load)).alias("blocks")


def _build_candidate_cells(
    candidates: DataFrame,
    forest: ChosenPathForest,
    max_docs: int,
    work_dir: ManagedFolder,
) -> DataFrame:
    """Build cells covering all candidate pairs. Blocks are fixed first, so two are paired once."""
    with_sides = candidates.withColumn(
        "side", F.expr("xxhash64(anchor, crowd = anchor)")
    )
    block_counts = work_dir.keep(
        "sides", with_sides.groupBy("side").agg(_required_block_count())
    )
    block = F.xxhash64("side", F.pmod(F.xxhash64("doc_id", "side"), "blocks"))
    with_blocks = lookup(
        with_sides, block_counts, ["side"], spread_by="doc_id"
    ).withColumn("block", block)
    tiles = _split_large_nodes(with_blocks, forest, max_docs, work_dir, "block")
    cell_blocks = map_groups(
        tiles, "tile", ["doc_id"], forest.candidate_blocks, "cell long, block long"
    )
    cell_blocks = work_dir.keep("meetings", cell_blocks.distinct())
    cells = lookup(with_blocks, cell_blocks, ["block"], spread_by="doc_id", how="inner")
    return work_dir.keep("cells", cells.select("cell", "doc_id").distinct())


def _with_component_ids(signatures: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``crowd`` column holding the smallest id each document is known to be connected to."""
    roots = components.selectExpr("node AS doc_id", "root AS crowd")
    joined = lookup(signatures, roots, ["doc_id"], spread_by="doc_id")
    return joined.withColumn("crowd", F.coalesce("crowd", "doc_id"))


def _filter_by_overlap_bound(
    candidates: DataFrame,
    texts: DataFrame,
    width: int,
    threshold: float,
    work_dir: ManagedFolder,
) -> DataFrame:
    """Keep candidates that could still match a document with at least ``partner_size`` shingles.

    The overlap of two documents is at most all the frequent shingles of either one, plus the rare
    shingles they share. The latter are counted exactly, so the bound causes no false negatives.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk for batch in batches for chunk in iter_text_chunks(batch["text"])
        ):
            shingles, sizes = compute_shingle_sets(chunk, width)
            order = np.argsort(shingles)
            starts, counts = find_runs(shingles[order])
            rare_counts = counts * (counts <= MAX_RARE_DOC_FREQUENCY)
            doc_indices = lengths_to_parent_indices(sizes)[
                order[concat_ranges(starts, rare_counts)]
            ]
            postings = to_list_array(
                _compute_fingerprints(shingles, sizes).take(doc_indices), rare_counts
            )
            distinct = shingles[order[starts]].view(np.int64)
            yield pa.record_batch(
                {"shingle": distinct, "n": counts, "holders": postings}
            )

    candidate_texts = lookup(
        texts,
        candidates.select("doc_id"),
        ["doc_id"],
        spread_by="doc_id",
        how="left_semi",
    )
    shingle_counts = map_batches(
        candidate_texts, count_shingles, "shingle long, n long, holders array<binary>"
    )
    merged_postings = "sort_array(array_distinct(flatten(collect_list(holders))))"
    rare = aggregate(
        shingle_counts, ["shingle"], n="sum(n)", holders=merged_postings
    ).where(f"n <= {MAX_RARE_DOC_FREQUENCY}")
    pairs = (
        aggregate(rare, ["holders"], n="count(*)")
        .selectExpr("*", "explode(holders) AS fingerprint")
        .selectExpr("n", "fingerprint", "explode(holders) AS other")
    )
    overlaps = aggregate(pairs, ["fingerprint", "other"], n="sum(n)")
    # A document's self-pair gives its total number of rare shingles.
    unshared = aggregate(
        overlaps, ["fingerprint"], n="max(n) - max(if(other = fingerprint, 0, n))"
    )
    with_counts = lookup(
        candidates,
        work_dir.keep("unshared", unshared),
        ["fingerprint"],
        spread_by="doc_id",
    )
    numerator, denominator = _to_fraction(threshold).as_integer_ratio()
    can_match = f"{numerator + denominator} * (size - coalesce(n, 0)) >= {numerator} * (size + partner_size)"
    return work_dir.keep("open-rivals", with_counts.where(can_match))


def _to_fraction(threshold: float) -> Fraction:
    return Fraction(threshold).limit_denominator(1_000_000)


def _split_large_nodes(
    signatures: DataFrame,
    forest: ChosenPathForest,
    max_docs: int,
    work_dir: ManagedFolder,
    *extra_columns: str,
) -> DataFrame:
    """Split large nodes until every member is in a ``tile`` small enough for one task."""
    columns = ["doc_id", "size", "crowd", "sketch", *extra_columns]
    members = signatures.selectExpr("explode(nodes) AS node", *columns)
    tiles = []
    for depth in range(1, forest.max_depth + 1):
        cluster_sizes = members.groupBy("node", "crowd").count()
        node_sizes = cluster_sizes.groupBy("node").agg(
            F.sum("count").alias("total"),
            F.max(F.struct("count", "crowd")).alias("largest"),
        )
        large_nodes = node_sizes.where(F.col("total") > max_docs).selectExpr(
            "node",
            "largest.crowd AS main_crowd",
            f"ceil(largest.count / {max_docs}) AS main_blocks",
            f"ceil((total - largest.count) / {max_docs}) AS other_blocks",
        )
        large_nodes = work_dir.keep(f"large-{depth}", large_nodes)
        members = lookup(members, large_nodes, ["node"], spread_by="doc_id")
        should_split = F.expr(
            f"coalesce(other_blocks, 0) > 1 AND {depth} < {forest.max_depth}"
        )
        tiles.append(
            _build_tiles(members.where(~should_split), columns).withColumn(
                "depth", F.lit(depth)
            )
        )
        if large_nodes.where(should_split).isEmpty():
            break
        to_split = members.where(should_split).drop(*large_nodes.columns[1:])
        members = work_dir.keep(
            f"members-{depth}", to_split.mapInArrow(forest.descend, to_split.schema)
        )
    return union_all(tiles)


def _build_tiles(members: DataFrame, columns: list[str]) -> DataFrame:
    """Build one tile per small node and one per pair of blocks in a large node.

    Pairs of blocks that both belong to a large node's largest cluster are skipped.
    """
    other_blocks = F.coalesce("other_blocks", F.lit(1))
    main_blocks = F.coalesce("main_blocks", F.lit(0))
    is_main = F.col("crowd") == F.col("main_crowd")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_main, other_blocks + F.pmod(doc_hash, main_blocks)).otherwise(
        F.pmod(doc_hash, other_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_main, other_blocks).otherwise(other_blocks + main_blocks) - 1,
    )
    tile = F.xxhash64("node", F.least(block, "partner"), F.greatest(block, "partner"))
    paired = members.where(other_blocks > 0).withColumn(
        "partner", F.explode(partner_blocks)
    )
    return paired.select(tile.alias("tile"), "node", *columns)


def _confirm(
    texts: DataFrame, cells: DataFrame, *, width: int, threshold: float
) -> DataFrame:
    """Compare full shingle sets per cell and return just enough edges ``a, b`` to link matches."""
    min_similarity = _to_fraction(threshold)

    def verify_cells(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        chunks = [
            compute_shingle_sets(chunk, width)
            for chunk in iter_text_chunks(batch["text"])
        ]
        shingles, sizes = (np.concatenate(arrays) for arrays in zip(*chunks))
        offsets = lengths_to_offsets(sizes)
        labels = np.arange(len(batch))
        for start, count in zip(*find_runs(batch["cell"].to_numpy())):
            set_sizes = sizes[start : start + count]
            intersection = compute_intersection_sizes(
                shingles[offsets[start] : offsets[start + count]], set_sizes
            )
            union = np.maximum(set_sizes[:, None] + set_sizes - intersection, 1)
            is_match = (
                min_similarity.denominator * intersection
                >= min_similarity.numerator * union
            )
            labels[start : start + count] = start + label_connected_components(
                count, *is_match.nonzero()
            )
        ids = batch["doc_id"].to_numpy()
        is_non_root = ids != ids[labels]
        yield pa.record_batch({"a": ids[is_non_root], "b": ids[labels][is_non_root]})

    cell_texts = lookup(texts, cells, ["doc_id"], spread_by="doc_id", how="inner")
    return map_groups(cell_texts, "cell", ["doc_id"], verify_cells, "a long, b long")
