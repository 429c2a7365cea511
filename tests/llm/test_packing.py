"""Test tokenization against the reference tokenizer and packing against a naive best fit."""

import math
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from certfleet.llm import queries
from certfleet.llm.corpus import read_table
from certfleet.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    best_fit,
    pack_pieces,
)
from certfleet.llm.tokenizing import (
    tokenize_into_pieces,
    make_text_encoder,
    get_tokenizer_path,
)
from tests.llm.support import documents, random_words, text, with_conflicting_columns

FRAGMENTS = [
    *"aZéÉíÍàÀß×İΣ字7 \n\t\x1c\x85'.,!?<|>$\u0301\u0338",
    "'s",
    "'RE",
    "the",
    "<|endoftext|>",
]


@cache
def encoders(name: str = queries.PACKING_TOKENIZER):
    tokenizer_json = Path(get_tokenizer_path(name)).read_text("utf-8")
    encode = Tokenizer.from_str(tokenizer_json).encode
    return (
        make_text_encoder(tokenizer_json),
        lambda body: encode(body, add_special_tokens=False).ids,
    )


def reference_best_fit(lengths: list[int], capacity: SequenceCapacity) -> list[int]:
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention])
    residuals, assignments = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        norms = [
            (
                np.array(capacity.weights) / limits**2 @ (residual - demand) ** 2,
                bin_index,
            )
            for bin_index, residual in enumerate(residuals)
            if (residual >= demand).all()
        ]
        assignments.append(min(norms)[1] if norms else len(residuals))
        residuals += [] if norms else [limits]
        residuals[assignments[-1]] = residuals[assignments[-1]] - demand
    return assignments


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(texts):
    encode_batch, reference_encode = encoders()
    assert encode_batch(pa.array(texts)).to_pylist() == [
        reference_encode(body) for body in texts
    ]


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_latin_characters_match_reference_for_each_tokenizer(name):
    encode_batch, reference_encode = encoders(name)
    texts = [f"{chr(code)} a{chr(code)}b,  c" for code in range(0x250)]
    assert encode_batch(pa.array(texts)).to_pylist() == [
        reference_encode(body) for body in texts
    ]


def test_best_fit_respects_token_document_and_attention_limits():
    capacity = SequenceCapacity(128, 4, 8192, (1.0, 0.5, 0.25))
    rng = random.Random(5)
    lengths = sorted(
        (rng.choice([rng.randint(1, 9), rng.randint(1, 90)]) for _ in range(300))
    )[::-1]
    sequence_ids, _ = best_fit(np.array(lengths), capacity)
    assert sequence_ids.tolist() == reference_best_fit(lengths, capacity)
    assert best_fit(np.array([90, 30]), capacity)[0].tolist() == [0, 1]
    assert best_fit(np.array([1] * 5), capacity)[0].tolist() == [0, 0, 0, 0, 1]


def test_packs_sample_corpus_losslessly_with_high_utilization(spark, data_root):
    data_dir, expected = str(data_root / "sf0.01"), []
    for doc in read_table(spark, data_dir, "documents").collect():
        token_ids = np.array([*encoders()[1](doc.text), 0], "<u4")
        for piece, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            expected.append((doc.doc_id, piece, start, len(chunk), zlib.crc32(chunk)))
    packed = queries.packed_sequences(spark, data_dir).collect()
    assert sorted(row[:5] for row in packed) == sorted(expected)

    sequences = defaultdict(list)
    for row in sorted(packed, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, total = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and total <= 2048
    assert len(sequences) <= 1.01 * math.ceil(sum(row.length for row in packed) / 2048)


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a " * 15),
    ]
    rows += [(5, "a " * 16), (6, text(random_words(1, 5_000)))]
    docs_df = with_conflicting_columns(documents(spark, rows), "ids", "length", "piece")
    pieces_df = tokenize_into_pieces(
        docs_df, get_tokenizer_path(queries.PACKING_TOKENIZER), piece_length=16
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "pool", "row", "offset"),
        SequenceCapacity(16, 2),
        500,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert max(len(row.doc_ids) for row in sequences.values()) == 2

    actual = defaultdict(list)
    expected = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        token_ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        actual[row.doc_id] += token_ids[row.offset : row.offset + row.length].tolist()
        assert row.pool == row.row == "mine"
    for doc_id, body in rows:
        expected[doc_id] += [*encoders()[1](body or ""), 0]
    assert actual == expected


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    path = get_tokenizer_path(queries.PACKING_TOKENIZER)
    assert pack_pieces(tokenize_into_pieces(documents(spark, []), path)).count() == 0
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(
            tokenize_into_pieces(documents(spark, [(1, "a b c d")]), path),
            SequenceCapacity(attention=24),
        )
