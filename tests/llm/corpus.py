"""Synthetic text and vectors for tests, plus edge-case rows that every operator must handle."""

from __future__ import annotations

import random
import re
import string
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from tests.sample import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

#: Null, blank, single-character, special-character and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "x",
    "Ünï çödé  𝔘   漢字 \x00 <|endoftext|>  ",
    "a" * 300_000,
    " ".join(f"w{n % 50_021}" for n in range(250_000)),
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tus va pe dor an is".split()


def prose(seed: int, length: int = 120) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "in"])
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) + rng.choice(
            [""] * 9 + ["."]
        )

    return " ".join(generate_word() for _ in range(length))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    rows = [
        (
            doc_id,
            text,
            [None, "en", "en", "de"][index % 4],
            f"s{index % 3}",
            len(text or ""),
        )
        for index, (doc_id, text) in enumerate(zip(ids or range(len(texts)), texts))
    ]
    return frame(spark, DOCUMENT_SCHEMA, rows).coalesce(3)


def with_conflicting_columns(table: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate and output columns."""
    names = (
        """score spans count size cell salt node root tile block kept topic tokens about
               probability sampled chance offset length row target signature""".split()
    )
    return table.selectExpr("*", *(f"'own' AS {name}" for name in names))


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def load_statement(name: str) -> str:
    return (
        files("standledger.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")
    )
