"""Labelled spans for a corpus that has none.

Excerpts of the corpus are labelled by the strict patterns. Randomly generated values are then set
into them, in the standard forms and in those that the patterns miss, along with harmless values
that look alike. No generated value refers to anybody.
"""

from __future__ import annotations

import random
import string
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from standledger.llm.frames import sample_at_most
from standledger.llm.pii.patterns import KINDS, passes_luhn, find_pattern_spans
from standledger.llm.workers import map_batches
from standledger.sources.files import working_folder

#: The forms of each kind of value. In them 9 is a digit, O an octet, H a group of hex digits,
#: W a word, N a name, D a top-level domain, K a key, and all else stands for itself.
PII_TEMPLATES = {
    "email": (
        "N@W.D",
        "N@W.D",
        "N@W9.W.D",
        "N@W.W.D",
        "N@W-W.D",
        "N [at] W [dot] D",
        "N(at)W(dot)D",
        "N[at]W.D",
        "N @ W.D",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "H:H:H:H:H:H:H:H",
        "H:H::H:H",
    ),
    "card": (
        "9999999999999999",
        "9999999999999999",
        "999999999999999",
        "9999 9999 9999 9999",
        "9999-9999-9999-9999",
        "9999.9999.9999.9999",
        "9999 999999 99999",
    ),
    "phone": (
        "+9 (999) 999-9999",
        "+9 (999) 999-9999",
        "+99 99 9999 9999",
        "+9-999-999-9999",
        "+99999999999",
        "(999) 999-9999",
        "999-999-9999",
        "999.999.9999",
        "09 99 99 99 99",
    ),
}
NON_PII_TEMPLATES = (
    "9",
    "99",
    "9999",
    "999999",
    "9.9.",
    "9.",
    "v9.99.9",
    "99.99",
    "$9,999.99",
    "99%",
    "(9999)",
    "9999-99-99",
    "99/99/9999",
    "99.99.9999",
    "99:99",
    "99:99:99",
    "9999-9999",
    "+99",
    "@W",
    "W.D",
    "https://W.D/W",
    "W=HHHHH",
    'W = "HHHHHHHHHH"',
    "K",
    "W_W",
    "W::W",
    "[W]",
    "W!!",
    "W%%%",
    "|",
)

_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "es", "io", "co.uk")

#: Longer words, such as encoded files, would crowd all else out of the training text.
_MAX_WORD_LENGTH = 100


def label_excerpts(
    documents: DataFrame,
    *,
    max_documents: int = 1000,
    excerpts: int = 4000,
    words: int = 40,
) -> DataFrame:
    """Make about ``excerpts`` rows of ``text`` and ``spans`` from at most ``max_documents``.

    A null text gives excerpts of generated values alone; no documents give no rows.
    """
    chosen = sample_at_most(documents.select("doc_id"), max_documents, by="doc_id")
    ids = [row.doc_id for row in chosen.collect()]
    sample = documents.where(documents["doc_id"].isin(ids)).selectExpr(
        "string(text) AS text"
    )
    per_document = -(-excerpts // max(1, len(ids)))
    span = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
    schema = pa.schema({"text": pa.string(), "spans": pa.list_(span)})

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].fill_null("").to_pylist():
                dice, tokens = random.Random(zlib.crc32(text.encode())), _label_words(
                    text
                )
                rows = [
                    _build_example(tokens, words, dice) for _ in range(per_document)
                ]
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = "text string, spans array<struct<kind:string,start:long,end:long>>"
    work = working_folder(documents.sparkSession, "personal-data")
    return work.keep("excerpts", map_batches(sample, label, columns))


def generate_value(kind: str | None, dice: random.Random) -> str:
    """A random value of a kind of personal data, or a harmless one for ``None``."""
    form = dice.choice(PII_TEMPLATES[kind] if kind else NON_PII_TEMPLATES)
    while True:
        value = "".join(_fill(symbol, dice) for symbol in form)
        if kind != "card" or passes_luhn(
            [int(digit) for digit in value if digit.isdigit()]
        ):
            return value


def _fill(symbol: str, dice: random.Random) -> str:
    def run(alphabet: str, shortest: int, longest: int) -> str:
        return "".join(dice.choices(alphabet, k=dice.randint(shortest, longest)))

    match symbol:
        case "9":
            return dice.choice(string.digits)
        case "O":
            return str(dice.randrange(dice.choice((10, 256, 256, 256))))
        case "H":
            return run("0123456789abcdef", 3, 4)
        case "W":
            return run(string.ascii_lowercase, 3, 8)
        case "K":
            return run(string.ascii_uppercase + string.digits, 8, 20)
        case "D":
            return dice.choice(_DOMAINS)
        case "N":
            form = dice.choice(("W", "W.W", "W_W", "W99", "W.99", "W.9", "W+W"))
            name = "".join(_fill(part, dice) for part in form)
            return name.title() if dice.random() < 0.1 else name
    return symbol


def _label_words(text: str) -> list[tuple[str, str | None]]:
    """The text as words, where each match of a pattern is one word with its kind."""
    tokens, done = [], 0
    for kind, start, end, _ in sorted(
        find_pattern_spans(text), key=lambda span: span.start
    ):
        if start >= done:
            tokens += [(word, None) for word in text[done:start].split(" ") if word]
            tokens.append((text[start:end], kind))
            done = end
    return tokens + [(word, None) for word in text[done:].split(" ") if word]


def _build_example(
    tokens: list[tuple[str, str | None]], words: int, dice: random.Random
) -> dict:
    first = dice.randrange(max(1, len(tokens) - words))
    tokens = [
        token
        for token in tokens[first : first + words]
        if len(token[0]) <= _MAX_WORD_LENGTH
    ]
    place = dice.randint(0, len(tokens))
    for kind in dice.choices([*KINDS, None, None, None], k=5):
        place = place if dice.random() < 0.2 else dice.randint(0, len(tokens))
        tokens.insert(place, (generate_value(kind, dice), kind))
    text, spans = "", []
    for word, kind in tokens:
        before, after = (
            dice.choice(("()", "<>", '""', ":,", " .", "\n\n")) if kind else ("", "")
        )
        before, after = (before.strip(" "), after) if dice.random() < 0.3 else ("", "")
        if kind:
            start = len(text) + len(before)
            spans.append({"kind": kind, "start": start, "end": start + len(word)})
        text += before + word + after + " "
    return {"text": text[:-1], "spans": spans}
