"""A minimal perfect hash over 32-byte digests, built as a cascade of bit arrays.

See Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets" (2017).
"""

from collections.abc import Sequence

import numpy as np

from certfleet.llm.words import mix64

_BITS_PER_KEY = 2


def build_levels(keys: np.ndarray) -> list[bytes]:
    """Build the bit arrays for distinct keys, given as rows of four 64-bit words.

    A key with no collision sets the bit at its position. Colliding keys move to the next level. In
    total, the levels use about 3.3 bits per key.
    """
    levels: list[bytes] = []
    while len(keys):
        num_bits = (_BITS_PER_KEY * len(keys) + 7) // 8 * 8
        positions = _positions(keys, len(levels), num_bits)
        is_unique = np.bincount(positions, minlength=num_bits) == 1
        levels.append(np.packbits(is_unique).tobytes())
        keys = keys[~is_unique[positions]]
    return levels


class PerfectHash:
    """Maps each of the n keys used to build the levels to a unique slot from 0 to n - 1."""

    def __init__(self, levels: Sequence[bytes]):
        self._sizes = [8 * len(level) for level in levels]
        self._bits = np.unpackbits(np.frombuffer(b"".join(levels), np.uint8)).astype(
            bool
        )
        self._ranks = np.cumsum(self._bits) - 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys also get one, so callers must verify the match."""
        slots = np.zeros(len(keys), np.int64)
        pending, level_start = np.arange(len(keys)), 0
        for level, num_bits in enumerate(self._sizes):
            positions = level_start + _positions(keys[pending], level, num_bits)
            is_set = self._bits[positions]
            slots[pending[is_set]] = self._ranks[positions[is_set]]
            pending = pending[~is_set]
            level_start = level_start + num_bits
        return slots


def _positions(keys: np.ndarray, level: int, num_bits: int) -> np.ndarray:
    hashes = np.zeros(len(keys), np.uint64)
    for word in keys.T:
        hashes = mix64(hashes ^ word, level)
    return (hashes % np.uint64(num_bits)).astype(np.int64)
