"""Tokenize texts with a ``tokenizers`` file and split the ids into pieces that fit a sequence."""

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from certfleet.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    map_arrow_partitions,
    concat_ranges,
    split_batches,
)
from certfleet.llm.corpus import select_texts
from certfleet.llm.word_cache import TOKENIZING_BATCH_BYTES, WordCache
from certfleet.llm.words import is_space

# Tokenizer config that lowercases text, drops whitespace and splits it into runs of letters, single
# digits and runs of symbols. With this config, no token spans two words.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin letters whose lowercase UTF-8 bytes map to themselves in the byte-level alphabet.
_PLAIN_WORD = re.compile(r"[ \n]?([A-Za-zÁ-ÌÎ-ÖØ-Þá-ìî-öø-ÿ]+)")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'!"#$%&)*,.:;?'))


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, piece_length: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split the ids into pieces of ``piece_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's last piece may be shorter. Null or empty
    text produces one piece containing only ``eos_id``. Every row is tokenized regardless of its id.

    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = make_text_encoder(broadcast_json.value)
        for batch in split_batches(batches, TOKENIZING_BATCH_BYTES):
            yield _pieces(batch["doc_id"], encode(batch["text"]), piece_length, eos_id)

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_arrow_partitions(select_texts(docs), tokenize_partition, schema)


def make_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.Array]:
    """Return a function that encodes texts to lists of token ids without adding special tokens.

    If the tokenizer encodes words independently, each distinct word is encoded once and cached.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_word(word: str) -> list[int]:
        if plain_match := _PLAIN_WORD.fullmatch(word):
            byte_level_word = plain_match[1].lower().encode().decode("latin-1")
            return [token.id for token in model.tokenize(byte_level_word)]
        return encode_text(word)

    cache = WordCache(lambda words: [encode_word(word) for word in words])

    def encode_cached(texts: pa.Array) -> pa.Array:
        data, text_offsets = flatten_bytes(texts)
        is_boundary = is_space(data[1:]) | (
            _IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]]
        )
        return cache.encode(data, text_offsets, np.flatnonzero(is_boundary) + 1)

    def encode_uncached(texts: pa.Array) -> pa.Array:
        return pa.array(map(encode_text, texts.to_pylist()), pa.list_(pa.int32()))

    return (
        encode_cached
        if _encodes_words_independently(json.loads(tokenizer_json))
        else encode_uncached
    )


def _encodes_words_independently(config: dict) -> bool:
    added_tokens = [token["content"] for token in config["added_tokens"]]
    return (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and all(re.fullmatch(r"<\|\w+\|>", token) for token in added_tokens)
    )


def _pieces(
    doc_ids: pa.Array, ids: pa.Array, piece_length: int, eos_id: int
) -> pa.RecordBatch:
    token_counts = ids.value_lengths().to_numpy().astype(np.int64)
    ids_with_eos = np.insert(
        ids.flatten().to_numpy().astype("<u4"),
        lengths_to_offsets(token_counts)[1:],
        eos_id,
    )
    piece_counts = token_counts // piece_length + 1
    doc_idx = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    piece_sizes = np.minimum(
        token_counts[doc_idx] + 1 - piece_idx * piece_length, piece_length
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * piece_length,
            "length": piece_sizes,
            "ids": binary_array(ids_with_eos, lengths_to_offsets(piece_sizes)),
        }
    )
