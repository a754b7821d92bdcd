from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import data_dir, make_df
from tieout.llm import tokens
from tieout.llm.packing import (
    PackingPattern,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from tieout.llm.queries import packing, read_corpus_table

EDGE_CASE_FRAGMENTS = [
    *"ab1.'é語😀",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    " ",
    "\x1c",
    "'s",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return tokens.Vocabulary(tokenizer_json).encoder(), Tokenizer.from_str(
        tokenizer_json
    )


def encode_token_ids(tokenizer: Tokenizer, text: str | None, *suffix_ids: int) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, *suffix_ids],
        "<u4",
    ).tobytes()


def get_sequence_lengths(pieces: list, capacity: int) -> dict[int, int]:
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda row: row.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert (
        sorted(lengths) == list(range(len(lengths)))
        and max(lengths.values()) <= capacity
    )
    return lengths


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(max_codepoint=0x36F)
    ).map("".join),
    st.integers(1, 40),
)
def test_chunked_encoding_matches_full_text_encoding(encoders, text, chunk_size):
    encode, reference_tokenizer = encoders
    with patch.object(tokens, "_STRETCH", chunk_size):
        assert encode(text) == encode_token_ids(reference_tokenizer, text)


def test_latin_character_encoding_matches_reference_tokenizer(encoders):
    encode, reference_tokenizer = encoders
    for codepoint in (*range(0x370), *range(0x2010, 0x205F)):
        text = "a{0}a 1{0}1 .{0}. {0}{0} {0}".format(chr(codepoint))
        assert encode(text) == encode_token_ids(reference_tokenizer, text)


@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_with_bounded_pattern_count(histogram):
    patterns = plan_patterns(histogram, 32)
    packed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.used
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 32
        )
        packed_counts.update(
            {length: repeats * pattern.packs for length, repeats in pattern.runs}
        )
    assert packed_counts == histogram and len(patterns) <= 2 * len(histogram)


def test_assigns_piece_to_shortest_pack():
    assert plan_patterns({8: 1, 6: 1, 2: 1}, 10) == [
        PackingPattern(8, ((8, 1),), 1),
        PackingPattern(8, ((6, 1), (2, 1)), 1),
    ]


def test_edge_case_documents_round_trip_through_packed_sequences(
    spark_at_scale, tokenizer
):
    rows = [(n, generate_text(n, n)) for n in range(30)]
    rows += [
        (30, None),
        (None, "no id"),
        (31, "twice"),
        (31, "twice"),
        (32, generate_text(1, 20_000)),
        (33, "x" * 50_000),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            add_conflicting_columns(documents(spark_at_scale, rows), "length"),
            capacity=48,
        ),
        48,
    )
    pieces = packed_df.collect()
    lengths = get_sequence_lengths(pieces, 48)
    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 48, pad_id=7).collect()
    }
    for sequence_id, length in lengths.items():
        assert sequences[sequence_id][4 * length :] == b"\x07\0\0\0" * (
            0 if length.bit_count() == 1 else 48 - length
        )

    actual_pieces = Counter(
        (
            row.doc_id,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    )
    encoded_docs = [
        (doc_id, encode_token_ids(tokenizer, text, 1)) for doc_id, text in rows
    ]
    assert actual_pieces == Counter(
        (doc_id, i // 4, ids[i : i + 192])
        for doc_id, ids in encoded_docs
        for i in range(0, len(ids), 192)
    )


def test_handles_extra_columns_invalid_lengths_and_empty_input(spark):
    results = pack_pieces(
        add_conflicting_columns(
            make_df(spark, "length bigint", [(5,), (5,)]), "number", "offset"
        ),
        10,
    ).collect()
    assert_conflicting_columns_preserved(results, "number")
    assert sorted(row.offset for row in results) == [0, 5]
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, "length bigint", [(11,), (None,), (3,)]), 10)
    assert pack_pieces(tokenize_and_split(documents(spark, []))).collect() == []


def test_job_packs_samples_with_low_padding_overhead(spark, tokenizer):
    corpus_dir = data_dir("sf0.01")
    docs = read_corpus_table(spark, corpus_dir, "documents").collect()
    token_ids = {row.doc_id: encode_token_ids(tokenizer, row.text, 1) for row in docs}
    pieces = packing(spark, corpus_dir).collect()
    for piece in pieces:
        assert piece.doc_tokens * 4 == len(token_ids[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][4 * piece.start :][: 4 * piece.length]
        )
    lengths = get_sequence_lengths(pieces, 2048)
    assert (
        sum(map(len, token_ids.values()))
        == 4 * sum(lengths.values())
        > 4 * 0.99 * 2048 * len(lengths)
    )
