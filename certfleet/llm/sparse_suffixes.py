"""Sample suffixes at minimizers and find duplicate windows among the sorted suffixes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certfleet.llm.batches import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concat_ranges,
    run_start_mask,
)
from certfleet.llm.words import mix64, split_words

# Each row stores 32-bit hashes of only the words covered by its anchor's windows: ``suffix`` holds
# the words from the anchor onward, and ``before`` holds the preceding words in reverse order.
SUFFIX_SCHEMA = """
    anchor long, slices long, doc_id long, version int, position long, suffix binary, before binary
"""

# One row per suffix: the confirmed duplicate word range (possibly empty), plus any unresolved part
# (``unsettled``) whose windows may appear in an earlier document in another block.
MATCH_SCHEMA = """
    doc_id long, version int, start long, stop long,
    unsettled struct<anchor: long, position: long, suffix: binary, before: binary>
"""

# A confirmed duplicate word range, or a candidate duplicate if the ``window`` hash is set.
CLAIM_SCHEMA = "doc_id long, version int, start long, stop long, window long"

_LOW_32_MASK = np.uint64((1 << 32) - 1)


class Anchors:
    """The minimizers of a batch of texts, each with the consecutive windows that selected it."""

    def __init__(self, texts: pa.Array, min_words: int, anchor_words: int):
        self._words = split_words(texts)
        shingles = self._words.shingles(anchor_words)
        windows, _ = self._words.windows(min_words)
        ranks = shingles & ~_LOW_32_MASK | np.arange(len(shingles), dtype=np.uint64)
        min_ranks = _sliding_minimum(ranks, min_words - anchor_words + 1)
        minimizer_positions = (min_ranks[windows] & _LOW_32_MASK).astype(np.int64)

        is_first = run_start_mask(minimizer_positions)
        self._positions = minimizer_positions[is_first]
        self._starts = windows[is_first]
        self._stops = windows[np.roll(is_first, -1)] + min_words
        self._hashes = shingles[self._positions].view(np.int64)
        self._rows = (
            np.searchsorted(self._words.bounds, self._positions, side="right") - 1
        )

    def distinct(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, hash and occurrence count of each distinct anchor per text."""
        order = np.lexsort((self._hashes, self._rows))
        rows = self._rows[order]
        hashes = self._hashes[order]
        run_starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(hashes))
        return (
            rows[run_starts],
            hashes[run_starts],
            np.diff(run_starts, append=len(rows)),
        )

    def suffixes(self, batch: pa.RecordBatch) -> dict:
        """Return ``SUFFIX_SCHEMA`` columns for the anchors in the batch's ``shared`` column."""
        shared = batch["shared"].flatten()
        shared_indices = pc.index_in(self._hashes, shared.field("anchor"))
        selected = np.flatnonzero(shared_indices.is_valid())
        positions = self._positions[selected]
        rows = self._rows[selected]
        right_lengths = self._stops[selected] - positions
        left_lengths = positions - self._starts[selected]
        word_hashes = self._words.hashes.astype("<u4")
        return {
            "anchor": self._hashes[selected],
            "slices": shared.field("slices").take(shared_indices.drop_null()),
            "doc_id": batch["doc_id"].take(rows),
            "version": batch["version"].take(rows),
            "position": positions - self._words.bounds[rows],
            "suffix": binary_array(
                word_hashes[concat_ranges(positions, right_lengths)],
                lengths_to_offsets(right_lengths),
            ),
            "before": binary_array(
                word_hashes[-concat_ranges(1 - positions, left_lengths)],
                lengths_to_offsets(left_lengths),
            ),
        }


class SortedSuffixes:
    """Finds duplicate windows in a block of suffixes sorted by anchor and suffix.

    Suffixes with a common prefix are adjacent. Those that also match on the rest of a window, left
    of the anchor, contain the same window. Occurrences outside the earliest document are
    duplicates. The earliest stays unresolved if another block may also contain the window.

    By default, blocks hold whole anchor groups or slices of them. If ``side`` is given (``suffix``
    or ``before``), blocks are ranges of a global sort by anchor and then by that column.
    """

    def __init__(
        self,
        block: pa.RecordBatch,
        min_words: int,
        anchor_words: int,
        side: str | None = None,
    ):
        if side == "before":
            order = pc.sort_indices(
                block, [("anchor", "ascending"), ("suffix", "ascending")]
            )
            block = block.take(order)
            boundary_rows = np.argsort(order.to_numpy())[[0, -1]]
        else:
            boundary_rows = [0, -1]
        self._block, self._min_words = block, min_words
        self._positions = block["position"].to_numpy()
        self._ahead, self._ahead_lengths = _unpack_word_matrix(
            block["suffix"], min_words + 1
        )
        self._behind, self._behind_lengths = _unpack_word_matrix(
            block["before"], min_words - anchor_words + 1
        )

        # Bound how many words on each side of a suffix can match in another block. In a sorted
        # range, the bound is its longest common prefix with the range's first or last row.
        anchors = block["anchor"].to_numpy()
        self._goes_on = np.isin(anchors, anchors[boundary_rows])
        self._open_ahead, self._open_behind = self._ahead_lengths, self._behind_lengths
        if side == "suffix":
            self._open_ahead = _max_common_prefix_lengths(
                boundary_rows, self._ahead, self._ahead_lengths
            )
        elif side == "before":
            self._open_behind = _max_common_prefix_lengths(
                boundary_rows, self._behind, self._behind_lengths
            )
        else:
            self._goes_on |= block["slices"].to_numpy() > 1

    def matches(self) -> dict:
        """Return ``MATCH_SCHEMA`` columns for suffixes with duplicate or unresolved windows."""
        start, stop, unresolved_windows = self._compare()
        is_unresolved = np.zeros(len(start), bool)
        is_unresolved[np.concatenate([rows for rows, _ in unresolved_windows])] = True
        rows = np.flatnonzero((stop > start) | is_unresolved)
        fields = {
            "anchor": self._block["anchor"].take(rows),
            "position": self._positions[rows],
            "suffix": _pack_word_matrix(
                self._ahead, self._open_ahead * is_unresolved
            ).take(rows),
            "before": _pack_word_matrix(
                self._behind, self._open_behind * is_unresolved
            ).take(rows),
        }
        unresolved_struct = pa.StructArray.from_arrays(
            list(fields.values()), list(fields), mask=pa.array(~is_unresolved[rows])
        )
        return self._ranges(rows, start[rows], stop[rows]) | {
            "unsettled": unresolved_struct
        }

    def claims(self) -> dict:
        """Return ``CLAIM_SCHEMA`` columns, with a row per duplicate suffix or unresolved window."""
        start, stop, unresolved_windows = self._compare()
        candidates = []
        for left, (rows, left_hashes) in enumerate(unresolved_windows):
            right = self._min_words - left
            right_hashes = mix64(self._ahead[rows, :right], np.arange(right)).sum(
                axis=1
            )
            window_hashes = (mix64(left_hashes) + right_hashes).view(np.int64)
            candidates.append((rows, self._positions[rows] - left, window_hashes))

        confirmed_rows = np.flatnonzero(stop > start)
        candidate_rows, candidate_starts, hashes = map(np.concatenate, zip(*candidates))
        windows = pa.concat_arrays(
            [pa.nulls(len(confirmed_rows), "int64"), pa.array(hashes)]
        )
        return self._ranges(
            np.concatenate([confirmed_rows, candidate_rows]),
            np.concatenate([start[confirmed_rows], candidate_starts]),
            np.concatenate([stop[confirmed_rows], candidate_starts + self._min_words]),
        ) | {"window": windows}

    def _compare(
        self,
    ) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """Return the start and stop of each suffix's duplicate range, and the unresolved windows.

        Unresolved windows are indexed by the number of words left of the anchor. Each entry holds
        the row indices and the hashes of that left context.
        """
        doc_ids = self._block["doc_id"].to_numpy()
        positions = self._positions
        prefix_lengths = _common_prefix_lengths(self._ahead, self._ahead_lengths)
        doc_order = np.argsort(doc_ids)

        start, stop = positions.copy(), positions.copy()
        left_hashes = np.zeros(len(positions), np.uint64)
        unresolved_windows = []
        for left in range(self._behind.shape[1]):
            right = self._min_words - left
            run_ids = np.cumsum(prefix_lengths < right)
            has_window = (self._behind_lengths >= left) & (self._ahead_lengths >= right)
            rows = doc_order[has_window[doc_order]]
            earliest_rows = rows[
                _first_occurrence_indices(mix64(left_hashes[rows], run_ids[rows]))
            ]
            is_duplicate = doc_ids[rows] > doc_ids[earliest_rows]
            may_span_blocks = (
                self._goes_on
                & (self._open_behind >= left)
                & (self._open_ahead >= right)
            )

            duplicates = rows[is_duplicate]
            unresolved = rows[~is_duplicate & may_span_blocks[rows]]
            start[duplicates] = positions[duplicates] - left
            stop[duplicates] = np.maximum(
                stop[duplicates], positions[duplicates] + right
            )
            unresolved_windows.append((unresolved, left_hashes[unresolved]))
            left_hashes = mix64(left_hashes + self._behind[:, left])
        return start, stop, unresolved_windows

    def _ranges(self, rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> dict:
        doc_keys = {
            name: self._block[name].take(rows) for name in ("doc_id", "version")
        }
        return doc_keys | {"start": starts, "stop": stops}


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's first occurrence."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.flatnonzero(run_start_mask(np.maximum.accumulate(codes)))[codes]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Compute the minimum of each sliding window of ``width`` values by repeated doubling."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _unpack_word_matrix(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into a zero-padded matrix of word hashes and its row lengths."""
    data, offsets = flatten_bytes(packed)
    lengths = np.diff(offsets) // 4
    matrix = np.zeros((len(packed), width), np.uint32)
    matrix[np.arange(width) < lengths[:, None]] = data.view("<u4")
    return matrix, lengths


def _pack_word_matrix(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack the first ``lengths[i]`` word hashes of each row. Inverse of ``_unpack_word_matrix``."""
    word_hashes = matrix[np.arange(matrix.shape[1]) < lengths[:, None]]
    return binary_array(word_hashes.astype("<u4"), lengths_to_offsets(lengths))


def _max_common_prefix_lengths(
    rows: Sequence[int], matrix: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each matrix row's longest common prefix (LCP), in words, with any of ``rows``."""
    max_lcp = np.zeros_like(lengths)
    for row in rows:
        past_end = (
            np.arange(matrix.shape[1]) >= np.minimum(lengths, lengths[row])[:, None]
        )
        max_lcp = np.maximum(
            max_lcp, ((matrix != matrix[row]) | past_end).argmax(axis=1)
        )
    return max_lcp


def _common_prefix_lengths(suffixes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the LCP array: the number of leading words each suffix shares with its predecessor."""
    past_end = (
        np.arange(suffixes.shape[1]) >= np.minimum(lengths[1:], lengths[:-1])[:, None]
    )
    return np.concatenate(
        [[0], ((suffixes[1:] != suffixes[:-1]) | past_end).argmax(axis=1)]
    )
