"""Tests for formatting and parsing conversations. All turns are synthetic."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from standledger.llm import chat
from tests.compare import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.sample import frame

FIELDS = ("type", "text", "uri", "width", "height", "seconds", "pages")


def part(part_type, **fields):
    return dict.fromkeys(FIELDS) | {"type": part_type, **fields}


def make_multimodal_turns(spark, rows):
    return frame(
        spark,
        f"conv_id bigint, turn bigint, role string, parts array<{chat.PART_SCHEMA}>",
        rows,
    )


def make_text_turns(spark, rows):
    turns = frame(spark, "conv_id bigint, turn bigint, role string, text string", rows)
    return corpus.with_conflicting_columns(turns).withColumn(
        "parts", chat.text_to_parts(F.col("text"))
    )


def test_parts_become_placeholders_with_references_and_token_counts(spark):
    user_parts = [
        part("image", uri="a.png", width=57, height=28),
        part("text", text="what <|image|>?"),
        part("audio", uri="b.wav", seconds=1.5),
    ]
    assistant_parts = [
        part(None, text="see é"),
        part("document", uri="c.pdf", pages=2),
        part("video"),
    ]
    turns = make_multimodal_turns(
        spark, [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)]
    )
    (row,) = chat.format_conversations(turns).collect()
    assert row.formatted == (
        "<|turn|>user<|says|><|image|>\nwhat &lt;|image|>?\n<|audio|><|end|>\n"
        "<|turn|>assistant<|says|>see é\n<|document|>\n<|attachment|><|end|>\n"
    )
    assert [tuple(attachment)[:3] for attachment in row.attachments] == [
        ("image", "a.png", 3),
        ("audio", "b.wav", 38),
        ("document", "c.pdf", 512),
        ("attachment", None, 1),
    ]
    assert all(
        row.formatted.startswith(f"<|{a.kind}|>", a.start) for a in row.attachments
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "see é\n<|document|>\n<|attachment|>"
    ]
    assert (row.n_turns, row.n_tokens) == (2, 2 * 4 + 4 + 3 + 38 + 512 + 1)


def test_visitor_subclass_adds_part_type_and_null_parts_render_empty(spark):
    class VideoPartVisitor(chat.PartVisitor):
        def visit_video(self, part):
            return self.placeholder("video", part, part["seconds"] * 100)

    rows = [
        (1, 0, None, [part("video", seconds=2.0), None, part("image")]),
        (1, 1, "user", None),
    ]
    (row,) = chat.format_conversations(
        make_multimodal_turns(spark, rows), visitor=VideoPartVisitor()
    ).collect()
    assert row.formatted == (
        "<|turn|><|says|><|video|>\n\n<|image|><|end|>\n<|turn|>user<|says|><|end|>\n"
    )
    assert [attachment.tokens for attachment in row.attachments] == [200, 1]


def test_escape_removes_special_tokens_and_round_trips(spark):
    rng = random.Random(0)
    fragments = "< | > & lt; amp; lsqb; [ / INST] s> end \n é".split(" ")
    texts = [("".join(rng.choices(fragments, k=8)),) for _ in range(5000)]
    escaped_col = chat.escape(F.col("text"))
    for text, escaped, unescaped in collect_rows(
        frame(spark, "text string", texts).select(
            "text", escaped_col, chat.unescape(escaped_col)
        )
    ):
        assert unescaped == text and not re.search(r"<\||</?s>|\[/?INST\]", escaped)


def test_conversations_round_trip_across_segments(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|end|>\n<|turn|>user<|says|>",
        "&lt;<",
    ]
    rows = [
        (1, turn, ["user", "assistant"][turn % 2], f"turn {turn}")
        for turn in range(700)
    ]
    rows += [(2, turn, "assistant", text) for turn, text in enumerate(texts)]
    rows += [
        (3, 0, None, "b"),
        (3, 0, "<|says|>", "a"),
        (3, 0, "<|says|>", "a"),
        (3, None, "user", "z"),
    ]
    rows += [(None, -5, "assistant", None)]

    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for conv_id in (1, 2, 3, None):
        turns = [
            (role or "", text or "")
            for row_conv_id, _, role, text in rows
            if row_conv_id == conv_id
        ]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        expected.append(
            (
                conv_id,
                len(turns),
                compute_digest(transcript),
                len(loss_text),
                compute_digest(loss_text),
            )
        )
    segments = chat.format_conversations(make_text_turns(spark, rows[::-1]))
    assert segments.where("conv_id = 1").count() == 6
    assert_same_rows(
        [row[:5] for row in collect_rows(chat.compute_conversation_digests(segments))],
        expected,
    )


def test_formatting_uses_no_python_udfs_and_handles_empty_input(spark, capsys):
    chat.compute_conversation_digests(
        chat.format_conversations(make_text_turns(spark, [(1, 0, "user", "a")]))
    ).explain()
    assert not re.search("Python|Pandas|MapInArrow", capsys.readouterr().out)
    assert chat.compute_conversation_digests(
        chat.format_conversations(make_text_turns(spark, []))
    ).isEmpty()
