"""Word-by-word tokenization, cached so that each distinct word is encoded only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from certfleet.llm.batches import binary_array, list_array

# Larger batches have more repeated words, but need about 20x their size in working memory.
TOKENIZING_BATCH_BYTES = 2 << 20
_CACHE_BYTES = 24 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Size-bounded cache that maps words to token ids.

    Entries are never evicted: a full cache keeps the earliest words, which include frequent ones.
    """

    def __init__(self, encode_words: Callable[[list[str]], list[list[int]] | pa.Array]):
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, splits: np.ndarray
    ) -> pa.Array:
        """Return token ids for each text in ``data``. Words start at text starts and ``splits``."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[splits] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        token_ids = self._ids_of(words.dictionary).take(words.indices)
        first_word_indices = np.searchsorted(word_offsets, text_offsets)
        # Arrow would otherwise retain the memory of its hash tables and old cache buffers.
        pa.default_memory_pool().release_unused()
        return list_array(
            token_ids.values, token_ids.offsets.to_numpy()[first_word_indices]
        )

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        cache_indices = self._places_of(unique_words)
        is_miss = cache_indices < 0
        new_words = unique_words.filter(is_miss)
        new_ids = pa.array(
            self._encode_words(new_words.cast(pa.string()).to_pylist()), _TOKEN_IDS_TYPE
        )
        combined_ids = pa.concat_arrays(
            [self._ids.take(cache_indices[~is_miss]), new_ids]
        )
        required_bytes = sum(
            array.nbytes for array in (self._words, self._ids, new_words, new_ids)
        )
        if required_bytes <= _CACHE_BYTES:
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, new_ids])
        ranks = np.where(
            is_miss, np.sum(~is_miss) + np.cumsum(is_miss), np.cumsum(~is_miss)
        )
        return combined_ids.take(ranks - 1)

    def _places_of(self, unique_words: pa.Array) -> np.ndarray:
        """Return each word's cache index, or -1. The hash table holds the batch, not the cache."""
        batch_indices = pc.index_in(self._words, unique_words)
        indices = np.full(len(unique_words), -1)
        indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        return indices
