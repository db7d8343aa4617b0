"""Queries that run the operators on a folder of corpus tables with production settings.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from standledger.llm import language_model, mixing, packing, pii, quality, toxicity
from standledger.llm.embedding_duplicates import embedding_duplicates
from standledger.llm.frames import lookup
from standledger.llm.near_duplicates import near_duplicates
from standledger.llm.neighbours import find_nearest_neighbours
from standledger.llm.pii.patterns import KINDS

#: Minimum scores for classifying a document as good and as toxic, respectively.
GOOD_FROM, TOXIC_FROM = 0.5, 0.3


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the URI of the byte-level BPE vocabulary in the local ``TOKENIZER_DIR`` folder."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def mix_targets(topic_col: str = "topic") -> dict[str, mixing.Target]:
    """Return targets that downweight large sources and, less strongly, languages and topics."""
    return {
        "source": mixing.PowerSmoothing(0.5),
        "lang": mixing.PowerSmoothing(0.7),
        topic_col: mixing.PowerSmoothing(0.7),
    }


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using a word bigram similarity threshold of 0.8."""
    return near_duplicates(
        read_table(spark, folder, "documents"), shingle_words=2, threshold=0.8
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being good with a weakly supervised classifier."""
    documents = read_table(spark, folder, "documents")
    scored = quality.score_quality(documents, quality.train_quality(documents))
    return scored.select("doc_id", "score", (F.col("score") >= GOOD_FROM).alias("kept"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log probability, holding out one seventh from model training."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(7)
    model = language_model.train_language_model(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def embedding_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate links and groups within each label at a cosine similarity of 0.98."""
    vectors = read_table(spark, folder, "embeddings")
    return embedding_duplicates(vectors, threshold=0.98, within="label")


def personal_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the regex matches."""
    documents = read_table(spark, folder, "documents")
    tagged = pii.find_personal_data(
        documents, pii.train_tagger(pii.label_excerpts(documents))
    )

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    def count_matches(kind: str) -> Column:
        return F.size(F.filter(regex_matches, lambda span: span.kind == kind)).cast(
            "long"
        )

    regex_matches = F.filter("spans", lambda span: span.by_pattern)
    return tagged.select(
        "doc_id",
        *(count_matches(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(format_spans(regex_matches), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sampling probabilities and draws that rebalance source, language and topic."""
    metadata = read_table(spark, folder, "documents").select(
        "doc_id", "source", "lang", mixing.describe_texts().alias("about")
    )
    return mixing.mix_to_targets(
        metadata.select("*", "about.*").drop("about"), mix_targets()
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return their positions and checksums."""
    documents = read_table(spark, folder, "documents")
    chunks = packing.tokenize_and_split(documents, default_tokenizer_path())
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, documents.count())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out one quarter from training."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(4)
    labels = read_table(spark, folder, "labels").where(~held_out)
    labelled = lookup(
        documents.select("doc_id", "text"),
        labels.selectExpr("doc_id", "toxic AS label"),
        ["doc_id"],
        spread_by="text",
        how="inner",
    )
    scored = toxicity.score_toxicity(documents, toxicity.train_toxicity(labelled))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _is_held_out(num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)
