"""Test batched word splitting and hashing."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from certfleet.llm.batches import split_batches
from certfleet.llm.words import split_words


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aaaaaaab\x00é \t\n\x0b\xa0", max_size=60), min_size=2, max_size=6)
)
def test_words_and_hashes_match_builtin_split(texts):
    words = split_words(pa.array(texts).slice(1))
    expected = [text.encode().split() for text in texts[1:]]
    flat_words = [word for row in expected for word in row]
    assert (words.bounds[1:] - words.bounds[:-1]).tolist() == [
        len(row) for row in expected
    ]
    assert words.lengths.tolist() == [len(word) for word in flat_words]
    assert (
        len(set(zip(flat_words, words.hashes)))
        == len(set(flat_words))
        == len(set(words.hashes))
    )


def test_split_batches_preserves_rows():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300)] + [None]
    batches = list(split_batches([pa.record_batch({"text": texts})], size=500))
    assert len(batches) > 2
    assert [text for batch in batches for text in batch["text"].to_pylist()] == texts
