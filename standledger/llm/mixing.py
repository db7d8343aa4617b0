"""Corpus sampling that jointly matches target token shares by source, language and topic.

Iterative proportional fitting (raking) adjusts the table of token totals to the target marginals.
Each cell's raked weight, divided by its token count, is the sampling probability of its documents.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from standledger.functions.columns import quote
from standledger.llm.arrays import lengths_to_parent_indices
from standledger.llm.frames import lookup, unique_column_name
from standledger.llm.raking import compute_cell_probabilities
from standledger.llm.text import hash_words, apply_text_udf, split_words
from standledger.sources.files import scratch_folder, working_folder


@dataclass(frozen=True)
class PowerSmoothing:
    """A target that raises each value's current share to ``power``: 1 is unchanged, 0 is uniform.

    Shares grow by at most a factor of ``max_boost``, so that one rare value cannot shrink the
    whole mix to its own size. Every value gets its own target, regardless of cardinality.
    """

    power: float = 0.5
    max_boost: float = 1.5


#: Either relative weights by value (unlisted values have zero weight) or a smoothing rule.
Target = Mapping[object, float] | PowerSmoothing


def describe_texts(n_topics: int = 8) -> Column:
    """Return a struct of ``n_tokens`` (words plus end marker) and ``topic`` for unlabelled corpora.

    The topic is assigned by hashing the text's most frequent word of at least six bytes into one
    of ``n_topics`` buckets. Null texts and texts without such a word get topic 0.
    """

    def describe(texts: pa.StringArray) -> dict:
        words, counts = split_words(pc.ascii_lower(texts))
        is_long = pc.binary_length(words).to_numpy() >= 6
        hashes = (hash_words(words.filter(is_long)) >> 32).astype(np.int64)
        keys, frequencies = np.unique(
            lengths_to_parent_indices(counts)[is_long] << 32 | hashes,
            return_counts=True,
        )
        top_keywords = np.zeros(len(texts), np.int64)
        np.maximum.at(top_keywords, keys >> 32, frequencies << 32 | keys & 0xFFFFFFFF)
        return {
            "n_tokens": counts + 1,
            "topic": ((top_keywords & 0xFFFFFFFF) % n_topics).astype(np.int32),
        }

    return apply_text_udf(describe, "n_tokens long, topic int")


def mix_to_targets(
    documents: DataFrame,
    targets: Mapping[str, Target],
    *,
    tokens: str = "n_tokens",
    token_budget: float = np.inf,
    seed: int = 0,
    outputs: tuple[str, str] = ("probability", "sampled"),
) -> DataFrame:
    """Add a calibrated sampling probability and a sampled flag as the columns named in ``outputs``.

    ``targets`` maps each column to the target token shares of its values. Sampling is without
    replacement, so the size of the mix is limited by the scarcest values and by ``token_budget``.
    Conflicting targets, such as when a source has only one language, result in a compromise.

    No rows are dropped. Null is treated as a regular value, target values without tokens are
    ignored, and null or negative token counts are treated as zero. A combination of values with no
    tokens uses no budget and is sampled unless a target gives one of its values zero weight.
    Sampling hashes ``doc_id`` and ``seed``, so it is deterministic across retries, and rows with
    the same id get the same random draw.
    """
    spark = documents.sparkSession
    key_col = unique_column_name(documents, "key")
    prob_col = unique_column_name(documents, "chance")
    # Use a struct as the join key: unlike plain columns, null struct fields compare equal.
    cell_key = F.struct(
        *(F.col(quote(name)).alias(f"value{n}") for n, name in enumerate(targets))
    )
    totals = documents.groupBy(cell_key.alias(key_col)).agg(
        F.sum(F.greatest(F.col(quote(tokens)).cast("double"), F.lit(0.0))).alias(
            "tokens"
        )
    )
    with scratch_folder(spark, "mix") as work_dir:
        totals = work_dir.keep(
            "totals", totals.withColumn("cell", F.monotonically_increasing_id())
        )
        max_key_bytes = totals.agg(
            F.max(F.octet_length(F.col(key_col).cast("string")))
        ).first()[0]
        join = partial(lookup, row_bytes=48 + 16 * len(targets) + (max_key_bytes or 0))
        cells, has_weight = totals, F.lit(True)
        for axis, target in enumerate(targets.values()):
            value = F.col(key_col)[f"value{axis}"]
            cells = cells.withColumn("own", F.struct(value.alias("value")))
            marginals = cells.groupBy("own").agg(
                F.min("cell").alias(f"level{axis}"), F.sum("tokens").alias("tokens")
            )
            marginals = work_dir.keep(f"sizes-{axis}", marginals)
            shares = marginals.withColumn(
                f"share{axis}", _target_share(target, marginals)
            ).drop("tokens")
            cells = work_dir.keep(
                f"cells-{axis}", join(cells, shares, ["own"], spread_by="cell")
            )
            if not isinstance(target, PowerSmoothing):
                has_weight &= _named_weight(target, value) > 0
        raked = compute_cell_probabilities(
            cells.drop(key_col, "own"), len(targets), token_budget, work_dir
        )
        cell_prob = F.when(F.col("tokens") > 0, F.col("probability")).otherwise(
            has_weight.cast("double")
        )
        prob_table = totals.join(raked, "cell").select(
            key_col, cell_prob.alias(prob_col)
        )
        prob_table = working_folder(spark, "mix").keep("probabilities", prob_table)

    probability = F.coalesce(prob_col, F.lit(0.0))
    draw = (
        F.shiftrightunsigned(F.xxhash64(F.lit(f"mix {seed}"), "doc_id"), 11) / 2.0**53
    )
    return (
        join(
            documents.withColumn(key_col, cell_key),
            prob_table,
            [key_col],
            spread_by="doc_id",
        )
        .withColumns(dict(zip(outputs, (probability, draw < probability))))
        .drop(key_col, prob_col)
    )


def _target_share(target: Target, marginals: DataFrame) -> Column:
    """Return the target share for each row of ``marginals``, the total ``tokens`` per value."""
    has_tokens = F.col("tokens") > 0
    if isinstance(target, PowerSmoothing):
        weight = _smoothed_weight(target, marginals.where(has_tokens))
    else:
        weight = _named_weight(target, F.col("own.value"))
    weight = F.when(has_tokens, weight).otherwise(0.0)
    return weight / (marginals.agg(F.sum(weight)).first()[0] or 1.0)


def _named_weight(weights: Mapping[object, float], value: Column) -> Column:
    weight_expr = F.when(F.lit(False), 0.0)
    for name, weight in weights.items():
        if weight < 0:
            raise ValueError("target weights must not be negative")
        weight_expr = weight_expr.when(value.eqNullSafe(name), float(weight))
    return weight_expr.otherwise(0.0)


def _smoothed_weight(smoothing: PowerSmoothing, marginals: DataFrame) -> Column:
    """Return smoothed weights capped by ``max_boost``, redistributing the excess to the rest."""
    if smoothing.max_boost < 0:
        raise ValueError("target weights must not be negative")
    smoothed = F.pow("tokens", float(smoothing.power))
    cap = F.col("tokens") * smoothing.max_boost
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = smoothed * scale >= cap
        n_capped, remaining_tokens, uncapped_weight = marginals.agg(
            F.count_if(is_capped),
            F.sum("tokens") - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, smoothed)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return F.least(smoothed * scale, cap)
        scale = remaining_tokens / uncapped_weight
        prev_n_capped = n_capped
