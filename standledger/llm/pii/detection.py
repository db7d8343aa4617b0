"""Train the PII tagger and apply it to a corpus together with the patterns."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from standledger.llm.arrays import flatten_bytes
from standledger.llm.frames import sample_at_most
from standledger.llm.pii.network import Network
from standledger.llm.pii.patterns import KINDS, Span, is_plausible, find_pattern_spans
from standledger.llm.pii.tagger import fit, encode_symbols, predict_spans, spans_to_tags
from standledger.llm.text import apply_text_udf
from standledger.llm.workers import map_batches

#: Labelled texts are split into segments of this many characters before sampling.
SEGMENT_LENGTH = 1024

_MAX_VALUE_LENGTH = 254


def train_tagger(
    labelled: DataFrame, *, max_segments: int = 8000, steps: int = 600
) -> Network:
    """Train on rows of ``text`` and ``spans``, an array of ``kind, start, end`` in code points.

    At most ``max_segments`` text segments are collected for training. Null texts and null spans
    are treated as empty. A tagger trained on empty input predicts no spans.
    """

    def split_into_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.binary_join_element_wise(batch["text"].fill_null(""), " ", "")
            symbols, lengths = encode_symbols(texts)
            segments = {"symbols": [], "tags": []}
            for row_symbols, spans in zip(
                np.split(symbols, lengths.cumsum()), batch["spans"].to_pylist()
            ):
                tags = spans_to_tags(len(row_symbols), spans or [])
                for start in range(0, len(row_symbols), SEGMENT_LENGTH):
                    segments["symbols"].append(
                        row_symbols[start : start + SEGMENT_LENGTH].tobytes()
                    )
                    segments["tags"].append(
                        tags[start : start + SEGMENT_LENGTH].tobytes()
                    )
            yield pa.record_batch(segments)

    segments = map_batches(
        labelled.select("text", "spans"),
        split_into_segments,
        "symbols binary, tags binary",
    )
    sample = sample_at_most(segments, max_segments, by="symbols").toArrow()
    return fit(
        *(flatten_bytes(column.combine_chunks())[0] for column in sample.columns), steps
    )


def find_personal_data(
    documents: DataFrame, tagger: Network, output_col: str = "spans"
) -> DataFrame:
    """Add or replace ``output_col`` with the PII spans found anywhere in each ``text``.

    Each span has ``kind`` (email, ip, card or phone), ``start``, ``end`` and ``by_pattern``. Spans
    are sorted by start, then kind. All pattern matches are kept, and the tagger adds plausible
    values that don't overlap them. All rows are preserved; a null or empty text has no spans.
    """
    span_fields = {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }

    def find_spans(texts: pa.StringArray) -> dict:
        spans_by_row = _detect_spans(tagger, texts)
        spans = [spans_by_row.get(row, []) for row in range(len(texts))]
        return {"spans": pa.array(spans, pa.list_(pa.struct(span_fields)))}

    schema = "spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    return documents.withColumn(output_col, apply_text_udf(find_spans, schema)["spans"])


def mask_personal_data(documents: DataFrame, tagger: Network) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one mask. All rows are preserved, and a null text stays null.
    """

    def mask_texts(texts: pa.StringArray) -> dict:
        masked = [None] * len(texts)
        for row, spans in _detect_spans(tagger, texts).items():
            text, parts, cursor = texts[row].as_py(), [], 0
            for kind, start, end, _ in spans:
                if start >= cursor:
                    parts += [text[cursor:start], f"<{kind.upper()}>"]
                cursor = max(cursor, end)
            masked[row] = "".join([*parts, text[cursor:]])
        return {"masked": pa.array(masked, pa.string())}

    masked = apply_text_udf(mask_texts, "masked string")["masked"]
    return documents.withColumn("text", F.coalesce(masked, "text"))


def _detect_spans(tagger: Network, texts: pa.StringArray) -> dict[int, list[Span]]:
    """Return the detected spans keyed by row index, omitting texts that have none."""
    predictions = defaultdict(list)
    for row, span in predict_spans(tagger, texts):
        predictions[row].append(span)
    candidate_rows = pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist()
    spans_by_row = {}
    for row in {*candidate_rows, *predictions}:
        text = texts[row].as_py()
        spans, is_covered = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in spans:
            is_covered[span.start : span.end] = True
        spans += [
            span
            for span in predictions[row]
            if span.end - span.start <= _MAX_VALUE_LENGTH
            and not is_covered[span.start : span.end].any()
            and is_plausible(span.kind, text[span.start : span.end])
        ]
        if spans:
            spans_by_row[row] = sorted(
                spans, key=lambda span: (span.start, KINDS.index(span.kind))
            )
    return spans_by_row
