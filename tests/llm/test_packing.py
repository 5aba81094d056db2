import math
import zlib
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import tokens
from shelfpulse.llm.corpus import get_tokenizer_path
from shelfpulse.llm.packing import Piece, pack_best_fit, pack_documents, explode_pieces
from shelfpulse.llm.queries import best_fit_packing
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, get_query_plan

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\xa0",
    " ",
    "\x1c",
    "a",
    "The",
    "'s",
    "é",
    "7",
    "!",
    "語",
    "😀",
]
TEXTS = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>"]), max_size=25).map(
    "".join
)


@cache
def tokenizer_and_encoder(name="byte_bpe_50k.json"):
    path = str(Path(get_tokenizer_path()).with_name(name))
    return Tokenizer.from_file(path), tokens.build_text_encoder(
        *tokens.load_tokenizer(path)
    )


def expected_pieces(rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer_and_encoder()[0].encode(
            text or "", add_special_tokens=False
        ).ids + [0]
        boundaries = [
            0,
            *range(len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity),
        ]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(pieces):
    length_by_sequence = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == length_by_sequence[piece.sequence_id]
        length_by_sequence[piece.sequence_id] += piece.length
    return list(length_by_sequence.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@given(texts=st.lists(st.none() | TEXTS, min_size=1, max_size=5))
@settings(deadline=None, max_examples=400)
def test_word_cache_preserves_token_ids(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    token_ids, counts = encoder(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        part.tolist() for part in np.split(token_ids, np.cumsum(counts)[:-1])
    ] == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 3000)
    tokenizer, encoder = tokenizer_and_encoder()
    for text in (generate_text(100, seed, 500) for seed in range(20)):
        assert encoder(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids


@given(st.lists(st.integers(1, 20), max_size=60), st.integers(1, 5))
def test_bins_match_reference_bounded_best_fit(lengths, max_open_bins):
    open_loads, closed_loads = [], []
    for length in lengths:
        best_fit_load = max(
            (load for load in open_loads if load + length <= 20), default=0
        )
        if best_fit_load:
            open_loads.remove(best_fit_load)
        open_loads = sorted([*open_loads, best_fit_load + length])
        if open_loads[-1] == 20 or len(open_loads) > max_open_bins:
            closed_loads.append(open_loads.pop())
    bins = pack_best_fit(
        (Piece(0, 0, 0, length, b"") for length in lengths), 20, max_open_bins
    )
    assert [
        sum(piece.length for piece in pieces) for pieces in bins
    ] == closed_loads + open_loads[::-1]


def test_packs_sample_corpus_efficiently_without_shuffle(spark):
    result = best_fit_packing(spark, data_dir("sf0.01"))
    assert "Exchange" not in get_query_plan(result)
    pieces = result.collect()
    expected = expected_pieces(sample_rows("documents", "doc_id", "text"), 2048)
    assert_rows_equal(
        [row[:5] for row in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) <= 2048 and len(lengths) <= 1.01 * math.ceil(
        sum(lengths) / 2048
    )


def test_handles_edge_case_rows_across_partitions(spark):
    boundary_texts = ["a" + " a" * repeats for repeats in (62, 63, 126)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, generate_text(30_000, 1)]),
        (3, "one"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(
        create_df(spark, rows, DOCUMENTS_SCHEMA), "pieces"
    ).repartition(3)
    pieces = explode_pieces(
        pack_documents(docs, get_tokenizer_path(), capacity=64, open_bins=2)
    ).collect()
    assert_rows_equal(
        [(*row[:4], row.token_ids) for row in pieces], list(expected_pieces(rows, 64))
    )
    assert max(sequence_lengths(pieces)) == 64


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            create_df(spark, [], DOCUMENTS_SCHEMA), get_tokenizer_path()
        ).collect()
        == []
    )
