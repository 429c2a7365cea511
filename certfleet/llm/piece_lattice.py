"""Batched Viterbi segmentation of words, reusing results for common prefixes.

Iterating over sorted words is a depth-first traversal of their trie: each word backtracks to its
longest common prefix with the previous word and descends from there. A stack holds the best path to
every node on the current branch, so each prefix is scored only once.

For BPE models, the wide part of the trie uses a vectorized breadth-first traversal instead.
"""

import math
import sys
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from certfleet.llm.batches import lengths_to_offsets, concat_ranges

_CACHE_SIZE = 1 << 18

# The fixed overhead of one vectorized level is about that of visiting this many nodes one by one.
_NODES_PER_LEVEL = 100

# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0

# The best path to a trie node: its score, its last piece, and a backpointer to the preceding path.
Path = tuple[float, str, "Path | None"]


class Lattice:
    """Segments words into the pieces with the highest total score, as a unigram model does."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self._prefixes = {
            piece[:stop] for piece in scores for stop in range(len(piece) + 1)
        }
        self._advance = lru_cache(_CACHE_SIZE)(self._pieces_ending)

    def segment(self, words: Sequence[str]) -> list[list[str]]:
        """Split each word into pieces. An out-of-vocabulary character becomes its own piece."""
        segmented: list[list[str]] = [[] for _ in words]
        advance, extend = self._advance, self._best_path
        paths: list[Path] = [(0.0, "", None)]
        suffixes, prev_word = [""], ""
        for idx in sorted(range(len(words)), key=words.__getitem__):
            word, prefix_length = words[idx], 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del paths[prefix_length + 1 :], suffixes[prefix_length + 1 :]
            for next_char in word[prefix_length:]:
                suffix, candidates = advance(suffixes[-1] + next_char)
                suffixes.append(suffix)
                paths.append(extend(paths, candidates))

            pieces, (_, piece, prev_path) = segmented[idx], paths[-1]
            while prev_path:
                pieces.append(piece)
                _, piece, prev_path = prev_path
            pieces.reverse()
            prev_word = word
        return segmented

    def piece_starts(self, words: Sequence[str]) -> np.ndarray:
        """Return each piece's character offset in the concatenated words, in unspecified order."""
        return lengths_to_offsets(
            [len(piece) for pieces in self.segment(words) for piece in pieces]
        )[:-1]

    def _pieces_ending(self, text: str) -> tuple[str, list[tuple[str, float]]]:
        """Return the longest suffix that is a prefix of a piece, and the pieces ending the text.

        Pieces are returned with their scores, longest first.
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        candidates = [
            (s, self._scores[s]) for s in suffixes if len(s) > 1 and s in self._scores
        ]
        candidates.append((text[-1], self._scores.get(text[-1], self._unknown_score)))
        return next(s for s in suffixes if s in self._prefixes), candidates

    def _best_path(
        self, paths: list[Path], candidates: list[tuple[str, float]]
    ) -> Path:
        best = (-math.inf, "", None)
        for piece, score in candidates:
            prev_path = paths[-len(piece)]
            if prev_path[0] + score > best[0]:
                best = (prev_path[0] + score, piece, prev_path)
        return best


class MergeLattice(Lattice):
    """Segments words exactly as a BPE model does, using scores only to rank merges.

    A segmentation matches the BPE result if and only if BPE leaves every pair of adjacent pieces
    unchanged. The lattice allows only those transitions, so exactly one path reaches each node.
    """

    def __init__(self, scores: Mapping[str, float]):
        super().__init__(scores)
        self._history = lru_cache(_CACHE_SIZE)(self._merges_within)
        self._may_follow = lru_cache(_CACHE_SIZE)(self._stay_apart)
        self._texts = _SymbolTable(self._prefixes)
        self._next_tails = self._texts.for_arrays(self._next_tail)
        self._longest_pieces = self._texts.for_arrays(self._longest_piece)
        self._kept_or_shorter_pieces = self._texts.for_arrays(self._kept_or_shorter)

    def piece_starts(self, words: Sequence[str]) -> np.ndarray:
        """Find piece offsets breadth-first, or word by word where that is faster for long words."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        starts = lengths_to_offsets(lengths)[order]
        lengths = lengths[order]
        num_long = np.argmin(
            lengths_to_offsets(lengths) + _NODES_PER_LEVEL * np.append(lengths, 0)
        )
        offsets_in_long_words = super().piece_starts(
            [words[idx] for idx in order[:num_long]]
        )
        offsets = [
            concat_ranges(starts[:num_long], lengths[:num_long])[offsets_in_long_words]
        ]

        code_points = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        last_pieces = self._walk_levels(
            code_points, starts[num_long:], lengths[num_long:]
        )
        starts, stops = starts[num_long:], (starts + lengths)[num_long:]
        while (unfinished := stops > starts).any():
            starts = starts[unfinished]
            stops = stops[unfinished]
            stops = stops - self._texts.lengths[last_pieces[stops - 1]]
            offsets.append(stops)
        return np.concatenate(offsets)

    def _walk_levels(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the last piece on the path to each character. Words must come longest first."""
        empty_id = self._texts.number_of("")
        piece_lengths = self._texts.lengths
        last_pieces = np.full(len(code_points), empty_id)
        nodes = np.zeros(len(starts), np.int64)
        suffixes = np.array([empty_id])
        widths = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        for depth, width in enumerate(widths):
            positions = starts[:width] + depth
            edges, nodes = _distinct_pairs(nodes[:width], code_points[positions])
            ends = np.empty(len(edges), np.int64)
            ends[nodes] = positions
            transitions = suffixes[edges >> 32], code_points[ends]
            suffixes = self._next_tails(*transitions)
            pieces = self._longest_pieces(*transitions)

            pending = np.arange(len(edges))
            while len(pending := pending[piece_lengths[pieces[pending]] > 1]):
                candidates = pieces[pending]
                sizes = piece_lengths[candidates]
                prev_pieces = np.where(
                    sizes > depth, empty_id, last_pieces[ends[pending] - sizes]
                )
                pieces[pending] = self._kept_or_shorter_pieces(prev_pieces, candidates)
                pending = pending[pieces[pending] != candidates]
            last_pieces[positions] = pieces[nodes]
        return last_pieces

    def _next_tail(self, suffix: str, char: str) -> str:
        return self._advance(suffix + char)[0]

    def _longest_piece(self, suffix: str, char: str) -> str:
        _, candidates = self._advance(suffix + char)
        return candidates[0][0]

    def _kept_or_shorter(self, prev_piece: str, piece: str) -> str:
        """Return ``piece`` if it can follow ``prev_piece``, else its next shorter suffix piece."""
        if self._stay_apart(prev_piece, piece):
            return piece
        return self._longest_piece(piece[1:-1], piece[-1])

    def _best_path(
        self, paths: list[Path], candidates: list[tuple[str, float]]
    ) -> Path:
        for piece, score in candidates:
            prev_path = paths[-len(piece)]
            # The single character is the last candidate, so accept it as the fallback.
            if len(piece) == 1 or self._may_follow(prev_path[1], piece):
                break
        return prev_path[0] + score, piece, prev_path

    def _merges_within(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge score, first symbol, last symbol) for each merge stage of a piece."""
        symbols, stages = list(piece), []
        while True:
            merge_scores = [
                self._scores.get(a + b, -math.inf) for a, b in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=-math.inf)
            stages.append((best_score, symbols[0], symbols[-1]))
            if best_score == -math.inf:
                return stages
            idx = merge_scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in order and check no cross-boundary merge takes priority."""
        if self._history(right)[-1][1] != right:
            return False
        if not left:
            return True
        left_stages = iter(self._history(left))
        right_stages = iter(self._history(right))
        (left_score, _, last), (right_score, first, _) = next(left_stages), next(
            right_stages
        )
        while True:
            boundary_score = self._scores.get(last + first, -math.inf)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score == right_score == -math.inf:
                return True
            if left_score >= right_score:
                left_score, _, last = next(left_stages)
            else:
                right_score, first, _ = next(right_stages)


class _SymbolTable:
    """Maps strings to integer ids: code points for single characters, higher ids for the rest."""

    def __init__(self, texts: set[str]):
        first_id = sys.maxunicode + 1
        self._texts = dict(
            enumerate((text for text in texts if len(text) != 1), first_id)
        )
        self._numbers = {text: symbol_id for symbol_id, text in self._texts.items()}
        self.lengths = np.ones(first_id + len(self._texts), np.int32)
        self.lengths[first_id:] = list(map(len, self._numbers))

    def number_of(self, text: str) -> int:
        return ord(text) if len(text) == 1 else self._numbers[text]

    def text_of(self, symbol_id: int) -> str:
        return chr(symbol_id) if symbol_id <= sys.maxunicode else self._texts[symbol_id]

    def for_arrays(self, func: Callable[[str, str], str]) -> Callable[..., np.ndarray]:
        """Vectorize a function of two strings over id arrays, calling it once per distinct pair."""

        @lru_cache(_CACHE_SIZE)
        def apply_to_pair(pair: int) -> int:
            return self.number_of(
                func(self.text_of(pair >> 32), self.text_of(pair & 0xFFFFFFFF))
            )

        def apply_to_arrays(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pairs, indices = _distinct_pairs(left, right)
            return np.fromiter(
                map(apply_to_pair, pairs.tolist()), np.int64, len(pairs)
            )[indices]

        return apply_to_arrays


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct pairs, with ``left`` in the upper 32 bits, and the inverse indices."""
    pairs = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
    return pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
