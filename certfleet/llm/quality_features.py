"""Document-level text features for quality scoring. No word lists are required."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from certfleet.llm.batches import flatten_bytes, run_start_mask
from certfleet.llm.words import split_words

_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\n",
    b".,",
    b"!?",
    bytes(set(string.punctuation.encode()) - set(b".,!?")),
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for members in _BYTE_CLASSES] for byte in range(256)], float
)

_SHORT_WORD, _LONG_WORD, _PHRASE_WORDS = 3, 20, 5
_WORD_BUCKETS = 256

# Each metric lies in [0, 1] and gets a piecewise linear encoding with one feature per bin. This
# lets a linear model learn nonlinear effects, such as a preference for mid-range values.
_NUM_METRICS = len(_BYTE_CLASSES) + 7
_BINS_PER_METRIC = 12

FEATURE_COUNT = _NUM_METRICS * _BINS_PER_METRIC + _WORD_BUCKETS


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row per text of byte class, word length, repetition and hashed word features."""
    data, text_offsets = flatten_bytes(texts)
    histograms = [
        np.bincount(data[a:b], minlength=256) for a, b in pairwise(text_offsets)
    ]
    class_fractions = (
        np.array(histograms)
        @ _BYTE_CLASS_MATRIX
        / np.maximum(np.diff(text_offsets), 1)[:, None]
    )

    words = split_words(texts)
    rows = np.arange(len(texts))
    word_counts = np.diff(words.bounds)
    word_rows = np.repeat(rows, word_counts)
    divisor = np.maximum(word_counts, 1)
    phrase_starts, phrase_counts = words.windows(_PHRASE_WORDS)
    phrase_hashes = words.shingles(_PHRASE_WORDS)[phrase_starts]
    word_repeats, max_word_repeats = _count_repeats(words.hashes, word_rows, len(rows))
    phrase_repeats, _ = _count_repeats(
        phrase_hashes, np.repeat(rows, phrase_counts), len(rows)
    )

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_rows, values, len(rows)) / divisor

    metrics = np.column_stack(
        [
            np.sqrt(class_fractions),
            np.log1p(word_counts) / 9,
            mean_over_words(words.lengths) / _LONG_WORD,
            mean_over_words(words.lengths <= _SHORT_WORD),
            np.sqrt(mean_over_words(words.lengths >= _LONG_WORD)),
            word_repeats / divisor,
            max_word_repeats / divisor,
            phrase_repeats / np.maximum(phrase_counts, 1),
        ]
    )
    binned = np.clip(
        metrics[:, :, None] * _BINS_PER_METRIC - np.arange(_BINS_PER_METRIC), 0, 1
    )

    flat_indices = word_rows * _WORD_BUCKETS + (
        words.hashes % np.uint64(_WORD_BUCKETS)
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(rows) * _WORD_BUCKETS
    ).reshape(len(rows), -1)
    return np.hstack(
        [binned.reshape(len(rows), -1), np.sqrt(bucket_counts / divisor[:, None])]
    )


def _count_repeats(
    hashes: np.ndarray, rows: np.ndarray, num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's total repeat count and the repeat count of its most frequent hash."""
    keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).astype(np.int64))
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_rows = keys[run_starts] >> 40
    repeats = np.diff(run_starts, append=len(keys)) - 1
    max_repeats = np.zeros(num_rows, np.int64)
    np.maximum.at(max_repeats, run_rows, repeats)
    return np.bincount(run_rows, repeats, num_rows), max_repeats
