"""Test tokenization, splitting and packing against the tokenizer and a naive best-fit packer."""

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from standledger.llm import packing, queries
from standledger.llm.tokens import Encoder
from tests.compare import collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


def definition(filename="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], filename).read_text(encoding="utf-8")


def expected_token_ids(texts, filename="byte_bpe_50k.json"):
    tokenizer = Tokenizer.from_str(definition(filename))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_with_word_cache_matches_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"  \n\n\t\r\x00\x1c\x7f\x85\xa0 é漢𝔘'.,1",
        "the",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    encoder = Encoder(definition(name))
    for num_texts in (1, 2000, 2000):
        texts = ["".join(rng.choices(fragments, k=i % 15)) for i in range(num_texts)]
        ids, counts = encoder.encode(pa.array(texts))
        assert [
            token_ids.tolist() for token_ids in np.split(ids, counts.cumsum())[:-1]
        ] == expected_token_ids(texts, name)


@pytest.mark.parametrize("open_bins", [1, 3, 50])
def test_packer_selects_best_fit_bin_and_closes_fullest(open_bins):
    rng, packer, free_space = (
        random.Random(1),
        packing.BestFitPacker(100, open_bins),
        [],
    )
    for length in (rng.randint(1, 99) for _ in range(3000)):
        best_fit = min((space for space in free_space if space >= length), default=100)
        if best_fit < 100 or len(free_space) == open_bins:
            free_space.remove(best_fit if best_fit < 100 else min(free_space))
        free_space += [best_fit - length] * (best_fit > length)
        assert packer.place(length)[1] == 100 - best_fit
        assert packer.still_open == len(free_space) <= open_bins
    with pytest.raises(ValueError, match="doesn't fit"):
        packer.place(101)


def test_documents_round_trip_through_packed_sequences_without_gaps(spark):
    texts = (
        [prose(n, n % 90) for n in range(300)] + EDGE_CASE_TEXTS[:5] + ["a " * 50_000]
    )
    texts += ["a" + " a" * extra for extra in (125, 126, 127, 254)]
    docs_df = corpus.with_conflicting_columns(documents(spark, texts))
    pieces_df = packing.tokenize_and_split(
        docs_df, queries.default_tokenizer_path(), capacity=128
    )
    packed_df = packing.pack_pieces(
        pieces_df, len(texts), capacity=128, open_bins=4
    ).cache()
    sequences = {
        row[0]: np.frombuffer(row[1], "<u4")
        for row in collect_rows(packing.assemble_sequences(packed_df))
    }
    assert max(map(len, sequences.values())) == 128

    rebuilt = defaultdict(list)
    for doc_id, piece, start, length, _, sequence_id, offset in sorted(
        collect_rows(packed_df)
    ):
        assert start == len(rebuilt[doc_id]) and (length == 128 or piece == 0)
        rebuilt[doc_id] += sequences[sequence_id][offset : offset + length].tolist()
    assert list(rebuilt.values()) == [[*ids, 0] for ids in expected_token_ids(texts)]
    assert sum(map(len, rebuilt.values())) == sum(map(len, sequences.values()))


@pytest.mark.parametrize("rows", [0, 5000])
def test_packs_every_duplicate_row(spark, rows):
    docs_df = documents(spark, [None] * rows, [7] * rows)
    packed_df = packing.pack_pieces(
        packing.tokenize_and_split(docs_df, queries.default_tokenizer_path()), rows
    )
    positions = sorted(collect_rows(packed_df.select("sequence_id", "offset")))
    assert positions == [divmod(i, 2048) for i in range(rows)]


def test_query_checksums_match_token_ids_and_padding_is_low(spark, medium_project):
    texts = dict(
        collect_rows(
            queries.read_table(spark, medium_project, "documents").select(
                "doc_id", "text"
            )
        )
    )
    ids_by_doc = dict(zip(texts, expected_token_ids(texts.values())))
    pieces = queries.packed_pieces(spark, medium_project).collect()
    for row in pieces:
        token_ids = np.array([*ids_by_doc[row.doc_id], 0], "<u4")[
            row.start : row.start + row.length
        ]
        assert row.ids_crc32 == zlib.crc32(token_ids)
    total_tokens = sum(len(token_ids) + 1 for token_ids in ids_by_doc.values())
    assert sum(row.length for row in pieces) == total_tokens
    assert len({row.sequence_id for row in pieces}) <= 1.005 * total_tokens / 2048
