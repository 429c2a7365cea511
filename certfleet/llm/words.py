"""Vectorized word splitting and hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from certfleet.llm.batches import lengths_to_offsets, flatten_bytes, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray, salt: np.ndarray | int = 0) -> np.ndarray:
    """Hash 64-bit values with a salted SplitMix64 mixing function."""
    values = (
        values + (np.atleast_1d(salt).astype(np.uint64) + np.uint64(1)) * GOLDEN_GAMMA
    )
    values ^= values >> np.uint64(30)
    values *= _FIRST_MULTIPLIER
    values ^= values >> np.uint64(27)
    values *= _SECOND_MULTIPLIER
    values ^= values >> np.uint64(31)
    return values


class Words(NamedTuple):
    """Flattened words of a batch of texts. Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``size``-word window within a text, and the count per text."""
        counts = np.maximum(np.diff(self.bounds) - size + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def shingles(self, size: int) -> np.ndarray:
        """Hash every ``size``-word shingle, including those that cross text boundaries."""
        count = max(len(self.hashes) - size + 1, 0)
        combined = np.zeros(count, np.uint64)
        for offset in range(size):
            combined *= GOLDEN_GAMMA
            combined += self.hashes[offset : offset + count]
        return mix64(combined)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and hash each word to 64 bits."""
    data, text_offsets = flatten_bytes(texts)
    starts, stops = word_spans(data, text_offsets)
    lengths = stops - starts
    return Words(
        _hash_spans(data, starts, lengths),
        lengths,
        np.searchsorted(starts, text_offsets),
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def word_spans(
    data: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = in_word[1:] != in_word[:-1]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary & in_word[1:]), np.flatnonzero(
        is_boundary & in_word[:-1]
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in 8-byte chunks. Most words fit in the first chunk."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    hashes = mix64(u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths)

    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, extra_chunk_counts)
    offset = 8 * concat_ranges(1, extra_chunk_counts)
    chunks = (
        u64_view[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks, -offset), lengths_to_offsets(extra_chunk_counts)[:-1]
    )
    return hashes
