"""Test shared-prefix Viterbi against brute force, SentencePiece IDs and exact round trips."""

import cProfile
import pstats
import random
from functools import cache
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from certfleet.llm import queries
from certfleet.llm.corpus import read_table
from certfleet.llm.piece_lattice import Lattice
from certfleet.llm.sentence_pieces import PieceCodec, decode, encode
from certfleet.llm.tokenizing import get_tokenizer_path
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)

SCORES = {
    "a": -2.0,
    "b": -3.0,
    "ab": -4.5,
    "ba": -5.5,
    "aab": -5.0,
    "bab": -8.0,
    "abab": -8.5,
}
FRAGMENTS = [
    *"aeé字😀7\n\t\x00.=-*",
    " ",
    "  ",
    " " * 9,
    "the",
    "tion",
    "<s>",
    "<0x41>",
    "=====",
]

# Appending this protobuf field to a serialized model sets its model type to unigram.
UNIGRAM_TRAINER_SPEC = b"\x12\x02\x18\x01"


@cache
def codecs(override: bytes = b"") -> tuple[PieceCodec, SentencePieceProcessor]:
    model = Path(get_tokenizer_path(queries.PIECE_MODEL)).read_bytes() + override
    return PieceCodec(model), SentencePieceProcessor(model_proto=model)


def best_score(word: str) -> float:
    candidate_scores = (
        SCORES[piece] + best_score(word[len(piece) :])
        for piece in SCORES
        if word.startswith(piece)
    )
    return max(candidate_scores, default=0.0)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab", max_size=9), max_size=12))
def test_viterbi_finds_the_best_segmentation(words):
    for word, pieces in zip(words, Lattice(SCORES).segment(words), strict=True):
        assert "".join(pieces) == word
        assert sum(map(SCORES.get, pieces)) == best_score(word)


def test_each_trie_node_is_scored_once():
    class CountingLattice(Lattice):
        nodes = 0

        def _best_path(self, paths, endings):
            self.nodes += 1
            return super()._best_path(paths, endings)

    words = ["abab", "b", "abb", "ababa", "ab", "ba"]
    lattice = CountingLattice(SCORES)
    lattice.segment(words)
    assert lattice.nodes == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_encoding_matches_sentencepiece_and_round_trips(texts):
    codec, reference = codecs()
    token_ids = codec.encode(pa.array(texts))
    assert token_ids.to_pylist() == [reference.encode(body) for body in texts]
    assert codec.decode(token_ids).to_pylist() == [
        body.replace("\u2581", " ") for body in texts
    ]


def test_large_batch_of_edge_case_words_matches_sentencepiece():
    (codec, reference), rng = codecs(), random.Random(1)
    vocabulary = reference.id_to_piece(list(range(reference.get_piece_size())))
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 12)))
        for fragments in (FRAGMENTS, vocabulary, ["\U0010ffff", "a", "aa"])
        for _ in range(3_000)
    ]
    texts += ["".join(random_words(2, 2_000)), "=" * 5_000]
    assert codec.encode(pa.array(texts)).to_pylist() == reference.encode(texts)


def test_unseen_words_with_known_syllables_avoid_per_character_python_calls():
    (codec, reference), rng = codecs(), random.Random(2)
    syllables = ["th", "er", "on", "ing", "st", "ea"]
    warmup_text, profiled_text = (
        text("".join(rng.choices(syllables, k=8)) for _ in range(20_000))
        for _ in range(2)
    )
    codec.encode(pa.array([warmup_text]))
    with cProfile.Profile() as profile:
        token_ids = codec.encode(pa.array([profiled_text]))
    assert token_ids.to_pylist() == [reference.encode(profiled_text)]
    assert pstats.Stats(profile).total_calls < len(profiled_text) / 10


def test_unigram_model_segments_by_piece_scores():
    codec, reference = codecs(UNIGRAM_TRAINER_SPEC)
    words = random_words(1, 300)
    actual = codec.encode(pa.array(words)).to_pylist()
    assert actual == reference.encode(words) != codecs()[1].encode(words)


def test_sample_corpus_matches_sentencepiece(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    encoded_by_id = collect_by_id(queries.piece_ids(spark, data_dir))
    docs_by_id = collect_by_id(read_table(spark, data_dir, "documents"))
    assert {doc_id: row.ids for doc_id, row in encoded_by_id.items()} == {
        doc_id: codecs()[1].encode(row.text) for doc_id, row in docs_by_id.items()
    }
    assert all(
        row.round_trip and row.n_tokens == len(row.ids)
        for row in encoded_by_id.values()
    )


def test_handles_edge_case_rows(spark):
    path = get_tokenizer_path(queries.PIECE_MODEL)
    rows = [
        (1, None),
        (2, ""),
        (None, " no  id "),
        (3, "twice"),
        (3, "twice"),
        (4, "a\u2581b"),
    ]
    rows += [(5, text(random_words(1, 50_000))), (6, "".join(random_words(2, 20_000)))]
    encoded_df = encode(
        with_conflicting_columns(documents(spark, rows), "ids", "round_trip"), path
    )
    assert [row.doc_id for row in encoded_df.filter("not round_trip").collect()] == [4]
    expected = [(doc_id, (body or "").replace("\u2581", " ")) for doc_id, body in rows]
    assert [tuple(row) for row in decode(encoded_df, path).collect()] == expected
    assert decode(encode(documents(spark, []), path), path).count() == 0


def test_decode_handles_null_control_and_invalid_token_ids(spark):
    hello_ids = codecs()[1].encode("hello")
    lead_byte_id = codecs()[1].piece_to_id("<0xC3>")
    rows = [
        (1, None),
        (2, [1, None, *hello_ids, 2]),
        (3, [*hello_ids, lead_byte_id]),
        (4, [*hello_ids, 10**6]),
    ]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    texts = [
        row.text
        for row in decode(encoded_df, get_tokenizer_path(queries.PIECE_MODEL)).collect()
    ]
    assert texts == ["", "hello", "hello\ufffd", "hello \u2047 "]
