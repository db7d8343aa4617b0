"""Format conversations with typed content parts for training, using only native Spark expressions.

The turn template is ``<|turn|>role<|says|>content<|end|>``. Parts are separated by newlines. Text
is rendered with special tokens escaped, and attachments as placeholders such as ``<|image|>``.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Schema of one content part of a turn. Each part type uses only the fields that apply to it.
PART_SCHEMA = "struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>"

TURN = "<|turn|>"
SAYS = "<|says|>"
END = "<|end|>\n"

#: Escape rules as (leading character, lookahead pattern, replacement entity). They cover this
#: template's special tokens as well as those of common instruction tokenizers.
_ESCAPES = (
    ("&", r"amp;|lt;|lsqb;", "&amp;"),
    ("<", r"\||/?s>", "&lt;"),
    ("[", r"/?INST\]", "&lsqb;"),
)


def escape(text: Column) -> Column:
    """Escape special tokens so that ``unescape`` can restore them. Null becomes an empty string."""
    text = F.coalesce(text, F.lit(""))
    for character, lookahead, entity in _ESCAPES:
        text = F.regexp_replace(text, f"{re.escape(character)}(?={lookahead})", entity)
    return text


def unescape(text: Column) -> Column:
    for character, _, entity in reversed(_ESCAPES):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


@dataclass(frozen=True)
class PartVisitor:
    """Renders a part as a struct of ``shown`` (the rendered text), ``kind``, ``uri`` and ``tokens``.

    ``tokens`` is the token count after the model expands placeholders. A part of type ``x`` is
    dispatched to ``visit_x``, so a subclass adds a type by adding a method. A null part or type is
    treated as text, an unknown type becomes a one-token ``attachment``, and a missing size defaults
    to the minimum.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = F.coalesce(part["type"], F.lit("text"))
        cases = [
            F.when(kind == method.removeprefix("visit_"), getattr(self, method)(part))
            for method in dir(self)
            if method.startswith("visit_")
        ]
        return F.coalesce(*cases, self.placeholder("attachment", part, F.lit(1)))

    def visit_text(self, part: Column) -> Column:
        escaped_text = escape(part["text"])
        return _build_rendered_part(
            escaped_text, "text", F.lit(None), self.count_tokens(escaped_text)
        )

    def visit_image(self, part: Column) -> Column:
        patch_columns = _ceil_at_least_one(part["width"] / self.patch_pixels)
        patch_rows = _ceil_at_least_one(part["height"] / self.patch_pixels)
        return self.placeholder("image", part, patch_columns * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        frames = _ceil_at_least_one(part["seconds"] * self.tokens_per_second)
        return self.placeholder("audio", part, frames)

    def visit_document(self, part: Column) -> Column:
        tokens = _ceil_at_least_one(part["pages"]) * self.tokens_per_page
        return self.placeholder("document", part, tokens)

    def placeholder(self, kind: str, part: Column, tokens: Column) -> Column:
        return _build_rendered_part(F.lit(f"<|{kind}|>"), kind, part["uri"], tokens)

    def count_tokens(self, text: Column) -> Column:
        """Estimate the token count without a vocabulary, assuming one token per word."""
        return F.regexp_count(text, F.lit(r"\S+"))


def text_to_parts(text: Column) -> Column:
    """Wrap plain text in an array containing a single text part."""
    return F.array(F.struct(F.lit("text"), text, *[F.lit(None)] * 5).cast(PART_SCHEMA))


def format_conversations(
    turns: DataFrame,
    *,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 128,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts``; ``parts`` is an array of ``PART_SCHEMA``.

    Returns one row per ``conv_id`` and ``segment``. A segment spans ``turns_per_segment`` turn
    numbers, so that very long conversations are split across tasks; most have only segment 0.

    - ``formatted``: the rendered text. Concatenating the segments gives the full conversation.
    - ``loss_spans``: ``start`` and ``end`` offsets of ``trained_role`` content, in code points.
    - ``attachments``: ``kind``, ``uri``, ``tokens`` and ``start`` of each placeholder, in order.
    - ``n_turns``, and ``n_tokens`` including special tokens and expanded placeholders.

    A null role, text or parts array is treated as empty. Rows with duplicate turn numbers are all
    kept, ordered by role and content. Rows with a null turn number come last, in a null segment.
    All rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    parts = F.coalesce(F.col("parts"), F.array().cast(f"array<{PART_SCHEMA}>"))
    rendered_turns = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("header"),
        F.transform(parts, visitor.visit).alias("parts"),
    )
    with_offsets = _with_start_offsets(F.col("parts"), first=F.length("header"), gap=1)
    turn = F.struct(
        "turn",
        "role",
        F.array_join("parts.shown", "\n").alias("shown"),
        "header",
        _build_attachments(
            F.filter(with_offsets, lambda part: part["kind"] != "text")
        ).alias("attachments"),
        (
            _array_sum(F.col("parts.tokens")) + visitor.count_tokens(F.col("role")) + 3
        ).alias("tokens"),
    )
    segment = F.floor(F.col("turn") / turns_per_segment).alias("segment")
    sorted_turns = F.sort_array(F.collect_list(turn))
    segments = rendered_turns.groupBy("conv_id", segment).agg(
        sorted_turns.alias("turns")
    )
    with_offsets = _with_start_offsets(
        F.col("turns"), first=F.lit(0), gap=len(END), lead="header"
    )

    def build_loss_span(turn: Column) -> Column:
        start = turn["start"] + F.length(turn["header"])
        return F.struct(
            start.alias("start"), (start + F.length(turn["shown"])).alias("end")
        )

    texts = F.transform(
        "turns", lambda turn: F.concat(turn["header"], turn["shown"], F.lit(END))
    )
    trained_turns = F.filter("turns", lambda turn: turn["role"] == trained_role)
    attachments = F.transform(
        "turns", lambda turn: _build_attachments(turn["attachments"], turn["start"])
    )
    return segments.withColumn("turns", with_offsets).select(
        "conv_id",
        "segment",
        F.array_join(texts, "").alias("formatted"),
        F.transform(trained_turns, build_loss_span).alias("loss_spans"),
        F.flatten(attachments).alias("attachments"),
        F.size("turns").cast("long").alias("n_turns"),
        _array_sum(F.col("turns.tokens")).alias("n_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``role`` and ``text`` structs."""
    bodies = F.filter(F.split(formatted, re.escape(END)), lambda body: body != "")

    def parse_turn(body: Column) -> Column:
        role = F.substring_index(F.substring_index(body, SAYS, 1), TURN, -1)
        text = F.substring_index(body, SAYS, -1)
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(bodies, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Extract, unescape and concatenate the text of all loss spans."""

    def extract_span(span: Column) -> Column:
        start = span["start"].cast("int")
        end = span["end"].cast("int")
        return unescape(formatted.substr(start + 1, end - start))

    return F.array_join(F.transform(loss_spans, extract_span), "")


def compute_conversation_digests(segments: DataFrame) -> DataFrame:
    """Parse and hash formatted conversations so they can be validated against their source.

    ``turns_sha256`` covers role, newline, text, newline of each turn, and ``loss_sha256`` covers
    the text of the loss spans. SHA-256 digests of segments cannot be combined, so unlike formatting
    this collects each whole conversation into one row.
    """
    formatted = F.col("formatted")
    newline = F.lit("\n")
    lines = F.transform(
        parse_turns(formatted),
        lambda turn: F.concat(turn["role"], newline, turn["text"], newline),
    )
    parsed_segment = F.struct(
        F.col("segment").isNull().alias("is_last"),
        "segment",
        lines.alias("lines"),
        extract_loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )
    conversations = segments.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(parsed_segment)).alias("read"),
        F.sum(F.length(formatted)).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )
    lines = F.flatten("read.lines")
    loss_text = F.array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        F.size(lines).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_tokens",
        "n_attachments",
    )


def _build_rendered_part(
    rendered_text: Column, kind: str, uri: Column, tokens: Column
) -> Column:
    return F.struct(
        rendered_text.alias("shown"),
        F.lit(kind).alias("kind"),
        uri.cast("string").alias("uri"),
        tokens.cast("long").alias("tokens"),
    )


def _ceil_at_least_one(value: Column) -> Column:
    return F.greatest(F.ceil(value).try_cast("int"), F.lit(1)).cast("long")


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _with_start_offsets(
    items: Column, *, first: Column, gap: int, lead: str | None = None
) -> Column:
    """Add a ``start`` offset to each item, beginning at ``first``.

    Each item spans its optional ``lead`` field, its ``shown`` text and ``gap`` trailing characters.
    """

    def append_next_offset(starts: Column, item: Column) -> Column:
        item_length = (
            F.length(item["shown"]) + gap + (F.length(item[lead]) if lead else 0)
        )
        return F.array_append(starts, F.element_at(starts, -1) + item_length)

    starts = F.slice(
        F.aggregate(items, F.array(first.cast("long")), append_next_offset),
        1,
        F.size(items),
    )
    return F.zip_with(items, starts, lambda item, start: item.withField("start", start))


def _build_attachments(parts: Column, base_offset: Column | int = 0) -> Column:
    def build_attachment(part: Column) -> Column:
        fields = [part[name].alias(name) for name in ("kind", "uri", "tokens")]
        return F.struct(*fields, (part["start"] + base_offset).alias("start"))

    return F.transform(parts, build_attachment)
