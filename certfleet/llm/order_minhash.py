"""Order MinHash sketches and exact pairwise text comparison.

See Marçais et al., "Locality-sensitive hashing for the edit distance" (2019).
"""

import hashlib
import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certfleet.llm.batches import lengths_to_offsets, list_array, run_start_mask
from certfleet.llm.words import GOLDEN_GAMMA, mix64, split_words

# Tolerance so that floating-point error does not reject a similarity exactly at the threshold.
EPSILON = 1e-9

_LOW_32_MASK = np.uint64((1 << 32) - 1)
_TAKEN = ~_LOW_32_MASK


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch parameters for near-duplicate detection.

    Words are split on whitespace and lowercased. Two texts are linked if two measures both reach
    ``threshold``: the Jaccard similarity of their shingle multisets, and their edit similarity,
    defined as 1 - (word edit distance / word count of the longer text). Each of the ``sketches``
    holds ``minima`` shingles. With the defaults, three in 100,000 pairs exactly at the threshold
    share no sketch; for texts under twenty words, this false negative rate is up to one in 100.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    minima: int = 4
    sketches: int = 20


class ShingledTexts:
    """A batch of texts split into words, and into shingles labelled by occurrence within a text."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        self._similarity = similarity
        self._words = split_words(pc.utf8_lower(texts))
        starts, self.sizes = self._words.windows(similarity.shingle_words)
        self._rows = np.repeat(np.arange(len(texts)), self.sizes)
        self.bounds = lengths_to_offsets(self.sizes)
        shingles = self._words.shingles(similarity.shingle_words)[starts]
        self.labels = mix64(shingles, _occurrence_numbers(mix64(shingles, self._rows)))

    def contents(self) -> list[bytes]:
        """Return a digest of each text's words."""
        hashes = self._words.hashes
        return [
            hashlib.blake2b(hashes[start:stop], digest_size=16).digest()
            for start, stop in pairwise(self._words.bounds)
        ]

    def buckets(self) -> pa.Array:
        """Return LSH bucket keys: per hash function, a hash of a text's minima in text order."""
        non_empty = self.sizes > 0
        starts = self.bounds[:-1][non_empty]
        positions = np.arange(len(self.labels), dtype=np.uint64)
        multipliers = mix64(
            np.arange(self._similarity.sketches, dtype=np.uint64)
        ) | np.uint64(1)
        keys = np.zeros((len(multipliers), len(starts)), np.uint64)
        for key, multiplier in zip(keys, multipliers):
            ranks = self.labels * multiplier & ~_LOW_32_MASK | positions
            selected = np.empty((self._similarity.minima, len(starts)), np.int64)
            for min_positions in selected:
                min_positions[:] = np.minimum.reduceat(ranks, starts) & _LOW_32_MASK
                ranks[min_positions] |= _TAKEN
            key += multiplier
            for labels in self.labels[np.sort(selected, axis=0)]:
                key[:] = key * GOLDEN_GAMMA + labels
        return list_array(
            keys.T.ravel().view(np.int64),
            lengths_to_offsets(non_empty * len(multipliers)),
        )

    def parities(self) -> pa.Array:
        """Return a parity bitmap for each text, in which every label flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the number of differing labels.
        Bitmap lengths are powers of two, so a longer bitmap can be XOR-folded onto a shorter one.
        """
        widths = 1 << np.ceil(np.log2(np.maximum(self.sizes / 48, 1))).astype(np.int64)
        offsets = lengths_to_offsets(widths)
        bits = (self.labels >> np.uint64(1)).view(np.int64) & (64 * widths - 1)[
            self._rows
        ]
        bitmaps = np.zeros(offsets[-1], np.int64)
        np.bitwise_xor.at(bitmaps, offsets[self._rows] + (bits >> 6), 1 << (bits & 63))
        return list_array(bitmaps, offsets)

    def linked(self, row: int, other: "ShingledTexts") -> bool:
        """Return whether the texts at ``row`` in this batch and ``other`` are near duplicates."""
        threshold = self._similarity.threshold - EPSILON
        left, right = (
            side.labels[slice(*side.bounds[row : row + 2])] for side in (self, other)
        )
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        if overlap < threshold * (len(left) + len(right) - overlap):
            return False
        left = self._words_of(row)
        right = other._words_of(row)
        max_edits = math.floor((1 - threshold) * max(len(left), len(right)))
        return banded_edit_distance(left, right, max_edits) is not None

    def _words_of(self, row: int) -> np.ndarray:
        return self._words.hashes[slice(*self._words.bounds[row : row + 2])]


def banded_edit_distance(
    first: np.ndarray, second: np.ndarray, max_edits: int
) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_edits``.

    Ukkonen's algorithm widens the band by one diagonal per edit and stores only the furthest
    position in ``first`` on each diagonal. Memory depends on band width, not sequence length.
    """
    target_diagonal = len(second) - len(first)
    if abs(target_diagonal) > max_edits:
        return None
    middle = max_edits + 1
    furthest = np.full(2 * middle + 1, -2)
    furthest[middle] = -1
    for edits in range(max_edits + 1):
        diagonals = np.arange(-min(edits, len(first)), min(edits, len(second)) + 1)
        idx = middle + diagonals
        ends = np.minimum(len(first), len(second) - diagonals)
        rows = np.maximum(
            np.maximum(furthest[idx], furthest[idx + 1]) + 1, furthest[idx - 1]
        )
        furthest[idx] = _extend_diagonals(
            first, second, np.minimum(rows, ends), diagonals, ends
        )
        if furthest[middle + target_diagonal] == len(first):
            return edits
    return None


def _extend_diagonals(
    first: np.ndarray,
    second: np.ndarray,
    rows: np.ndarray,
    diagonals: np.ndarray,
    ends: np.ndarray,
) -> np.ndarray:
    """Advance along each diagonal while the sequences match. Most mismatch immediately."""
    active = np.flatnonzero(rows < ends)
    for idx in active[first[rows[active]] == second[rows[active] + diagonals[active]]]:
        row, shift, stride = rows[idx], diagonals[idx], 64
        while row < ends[idx]:
            stop = min(row + stride, ends[idx])
            mismatches = first[row:stop] != second[row + shift : stop + shift]
            if mismatches[first_mismatch := mismatches.argmax()]:
                row += first_mismatch
                break
            row, stride = stop, 2 * stride
        rows[idx] = row
    return rows


def _occurrence_numbers(values: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each value."""
    order = np.argsort(values, kind="stable")
    indices = np.arange(len(values))
    counts = np.empty(len(values), np.int64)
    counts[order] = indices - np.maximum.accumulate(
        np.where(run_start_mask(values[order]), indices, 0)
    )
    return counts
