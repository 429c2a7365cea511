"""Encode and decode a corpus with a SentencePiece model, using shared-prefix Viterbi.

Each task splits its texts into words at space markers and segments only the distinct words that are
not already cached. No shuffle is needed. The ``sentencepiece`` library loads the model and
normalizes the texts.
"""

import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from certfleet.llm.batches import (
    lengths_to_offsets,
    flatten_bytes,
    list_array,
    split_batches,
)
from certfleet.llm.corpus import select_texts
from certfleet.llm.piece_lattice import Lattice, MergeLattice
from certfleet.llm.word_cache import TOKENIZING_BATCH_BYTES, WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_UNKNOWN_SURFACE = " \N{DOUBLE QUESTION MARK} "
_CROSS_WORD_PATTERN = re.compile(f"[^{_SPACE_MARK}]{_SPACE_MARK}|.\n", re.DOTALL)


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``round_trip`` (whether the ids decode to the input).

    The ids match the ``sentencepiece`` library for BPE or unigram models with byte fallback and no
    user-defined symbols. Null or empty text produces no ids. Every row is encoded regardless of its
    id. The round trip fails only if the model's normalization is lossy for that text; for example,
    every model treats a literal space marker (U+2581) as a space.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(broadcast_model.value)
        for batch in split_batches(batches, TOKENIZING_BATCH_BYTES):
            ids = codec.encode(batch["text"])
            round_trip = pc.equal(codec.decode(ids), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    return select_texts(docs).mapInArrow(
        encode_partition, "doc_id long, ids array<int>, round_trip boolean"
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null lists, null ids and control ids decode to the empty string. Out-of-vocabulary ids decode to
    the unknown piece, and invalid UTF-8 bytes to U+FFFD.
    """
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        Path(model_path).read_bytes()
    )

    def decode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(broadcast_model.value)
        for batch in batches:
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": codec.decode(batch["ids"])}
            )

    ids = F.coalesce(F.array_compact("ids"), F.array()).alias("ids")
    cleaned = encoded.select(F.col("doc_id").cast("long"), ids)
    return cleaned.mapInArrow(decode_partition, "doc_id long, text string")


class PieceCodec:
    """Per-task encoder and decoder for a serialized SentencePiece model."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self._normalize = processor.normalize
        self._unknown_id = processor.unk_id()
        self._adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        self._piece_ids = {}
        self._byte_ids = {}
        scores = {}
        surfaces = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                self._byte_ids[surfaces[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unused(piece_id):
                surfaces.append(b"")
            elif processor.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            else:
                surfaces.append(piece.replace(_SPACE_MARK, " ").encode())
                self._piece_ids[piece], scores[piece] = [piece_id], processor.get_score(
                    piece_id
                )
        if len(self._byte_ids) < 256 or any(map(_CROSS_WORD_PATTERN.search, scores)):
            raise ValueError(
                "the model needs byte fallback, and no piece may span two words"
            )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._lattice = (
            Lattice(scores) if _is_unigram(processor) else MergeLattice(scores)
        )
        self._cache = WordCache(self._encode_words)
        self._piece_cache = WordCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to token ids, starting a word at each newline or run of space markers."""
        normalized = pa.array(map(self._normalize, texts.to_pylist()), pa.string())
        data, text_offsets = flatten_bytes(normalized)
        byte0, byte1, byte2 = _SPACE_MARK.encode()
        markers = np.flatnonzero(
            (data[:-2] == byte0) & (data[1:-1] == byte1) & (data[2:] == byte2)
        )
        run_starts = markers[np.diff(markers, prepend=-4) > 3]
        split_offsets = np.concatenate([run_starts, np.flatnonzero(data == ord("\n"))])
        return self._cache.encode(data, text_offsets, split_offsets)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(np.where(in_vocab, flat_ids, self._unknown_id))
        surfaces_by_text = list_array(
            surfaces, lengths_to_offsets(ids.value_lengths().to_numpy())
        )
        text_bytes = pc.binary_join(
            surfaces_by_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()
        dummy_prefix = b" " if self._adds_space else b""
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in text_bytes
        ]
        return pa.array(texts, pa.string())

    def _encode_words(self, words: list[str]) -> pa.Array:
        data, word_offsets = flatten_bytes(pa.array(words, pa.string()))
        character_starts = np.flatnonzero(data & 0xC0 != 0x80)
        split_offsets = character_starts[self._lattice.piece_starts(words)]
        return self._piece_cache.encode(data, word_offsets, split_offsets)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        return [self._piece_ids.get(piece) or self._bytes_of(piece) for piece in pieces]

    def _bytes_of(self, character: str) -> list[int]:
        return [self._byte_ids[byte] for byte in character.encode()]


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe for unigram-only n-best encoding, since the library does not expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
