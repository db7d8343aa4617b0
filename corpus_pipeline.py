"""Corpus pipeline: filter, deduplicate, mask, mix and pack documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names, and empty input
produces empty output. Usage: ``corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.llm import mixing, packing, pii, quality
from standledger.llm.frames import unique_column_name
from standledger.llm.near_duplicates import drop_near_duplicates
from standledger.llm.queries import (
    GOOD_FROM,
    default_tokenizer_path,
    mix_targets,
    read_table,
)
from standledger.session import session_builder
from standledger.sources.files import working_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a weakly supervised quality classifier, which also drops null and blank texts."""
    score_col = unique_column_name(docs, "score")
    scored_df = quality.score_quality(docs, quality.train_quality(docs), score_col)
    return scored_df.where(F.col(score_col) >= GOOD_FROM).drop(score_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the first.

    Duplicate rows are kept once. Texts without words are never near-duplicates and are all kept.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII (addresses and numbers) and recompute ``n_chars``, preserving all rows and nulls."""
    masked_df = pii.mask_personal_data(docs, pii.train_tagger(pii.label_excerpts(docs)))
    return masked_df.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions by source, language and topic; null is its own category."""
    features_col, tokens_col, topic_col, probability_col, sampled_col = temp_cols = [
        unique_column_name(docs, name)
        for name in ("about", "tokens", "topic", "probability", "sampled")
    ]
    features_df = docs.withColumn(features_col, mixing.describe_texts()).withColumns(
        {
            tokens_col: F.col(features_col)["n_tokens"],
            topic_col: F.col(features_col)["topic"],
        }
    )
    mixed_df = mixing.mix_to_targets(
        features_df,
        mix_targets(topic_col),
        tokens=tokens_col,
        outputs=(probability_col, sampled_col),
    )
    return mixed_df.where(F.col(sampled_col)).drop(*temp_cols)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its chunks, with their token IDs, into 2,048-token sequences.

    Null text is treated as empty. Use ``packing.assemble_sequences`` to get one row per sequence.
    """
    chunks_df = packing.tokenize_and_split(docs, default_tokenizer_path())
    return packing.pack_pieces(chunks_df, docs.count())


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising each one's output."""
    work_dir = working_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    previous_name = None
    for name, stage in STAGES:
        docs = work_dir.keep(name, stage(spark, docs, sf_dir))
        if previous_name:
            work_dir.remove(previous_name)
        previous_name = name
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    packed = run(session_builder("corpus").getOrCreate(), tables)
    packing.assemble_sequences(packed).write.parquet(output)
