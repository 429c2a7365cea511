"""Tests for Order MinHash, banded alignment and near-duplicate clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from certfleet.llm.near_dedup import cluster_near_duplicates
from certfleet.llm.order_minhash import (
    ShingledTexts,
    SimilarityConfig,
    banded_edit_distance,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)


def edit_distance(left, right) -> int:
    row = list(range(len(right) + 1))
    for i, left_token in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_token in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_token != right_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def brute_force_classes(rows: list[tuple]) -> dict[int, int]:
    words = {doc_id: body.lower().split() for doc_id, body in rows}
    shingles = {
        key: Counter(zip(*(doc_words[i:] for i in range(5))))
        for key, doc_words in words.items()
    }
    class_ids = {doc_id: doc_id for doc_id in words}
    for left, right in combinations(words, 2):
        overlap = (shingles[left] & shingles[right]).total()
        max_length = max(len(words[left]), len(words[right]))
        is_similar = overlap and 5 * overlap >= 4 * (
            shingles[left].total() + shingles[right].total() - overlap
        )
        if is_similar and 5 * edit_distance(words[left], words[right]) <= max_length:
            min_id, max_id = sorted((class_ids[left], class_ids[right]))
            class_ids = {
                key: min_id if label == max_id else label
                for key, label in class_ids.items()
            }
    return class_ids


def apply_random_edits(
    words: list[str], num_edits: int, rng: random.Random
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = random_words(
            rng.getrandbits(40), rng.randint(0, 1)
        )
    return words


def compute_class_ids(docs, config=SimilarityConfig()) -> dict[int, int]:
    rows = collect_by_id(cluster_near_duplicates(docs, config))
    assert all(row.kept == (row.doc_id == row.class_id) for row in rows.values())
    return {doc_id: row.class_id for doc_id, row in rows.items()}


@settings(deadline=None, database=None, max_examples=300)
@given(*[st.lists(st.integers(0, 2), max_size=14)] * 2, st.integers(0, 15))
def test_banded_edit_distance_is_exact_within_band(left, right, band):
    distance = edit_distance(left, right)
    expected = distance if distance <= band else None
    assert banded_edit_distance(np.array(left), np.array(right), band) == expected


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    head = random_words(1, 300)
    tail = random_words(2, 300)
    config = SimilarityConfig(sketches=200)
    texts = [
        text(head, tail),
        text(head, ["new"], tail),
        text(tail, head),
        text(head, tail, tail),
    ]
    original, *variants = ShingledTexts(pa.array(texts), config).buckets().to_pylist()
    one_edit, swapped, repeated = (
        len(set(original) & set(variant)) for variant in variants
    )
    assert one_edit > 170 and swapped < 50 and repeated < 70
    assert (
        ShingledTexts(pa.array(texts[3:]), config).buckets().to_pylist() == variants[2:]
    )


def test_clusters_match_brute_force(cramped_spark):
    rng = random.Random(7)
    passage = random_words(0, 70)
    texts = []
    for seed in range(1, 13):
        base = random_words(seed, rng.choice([30, 50, 53, 100, 200]))
        texts += [
            text(apply_random_edits(base, rng.randint(0, len(base) // 20), rng))
            for _ in range(5)
        ]
    texts += [
        text(apply_random_edits(random_words(99, 80), rng.randint(1, 5), rng))
        for _ in range(50)
    ]
    texts += [
        text(random_words(200 + i, rng.randint(3, 40)), passage) for i in range(40)
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force_classes(rows)
    assert 40 < len(set(expected.values())) < 120
    assert compute_class_ids(documents(cramped_spark, rows)) == expected


def test_finds_duplicate_pair_when_bucket_pivot_matches_neither(spark):
    config = SimilarityConfig(sketches=1, minima=1)
    passage = random_words(0, 100)
    candidates = [text(passage, random_words(seed, 40)) for seed in range(1, 30)]
    sketches = (
        ShingledTexts(pa.array([text(passage), *candidates]), config)
        .buckets()
        .to_pylist()
    )
    pivot, dissimilar, original = [
        body for body, key in zip(candidates, sketches[1:]) if key == sketches[0]
    ][:3]
    docs = documents(
        spark,
        [(1, pivot), (2, dissimilar), (3, original), (4, original.rpartition(" ")[0])],
    )
    assert compute_class_ids(docs, config) == {1: 1, 2: 2, 3: 3, 4: 3}


def test_handles_edge_cases(spark):
    long_doc = random_words(1, 60_000)
    head = random_words(2, 200)
    tail = random_words(3, 200)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two words"),
        (5, "two  WORDS"),
        (6, "two more"),
    ]
    rows += [
        (7, text(long_doc)),
        (8, text(apply_random_edits(long_doc, 200, random.Random(1)))),
        (9, text(long_doc[:30_000])),
    ]
    rows += [
        (10, text(head, tail)),
        (10, text(head, tail)),
        (11, text(tail, head)),
        (None, "x"),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "bucket", "class_id", "size", "left"
    )
    expected = {1: 1, 2: 1, 3: 1, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 11}
    assert compute_class_ids(docs) == expected


def test_handles_empty_input(spark):
    assert compute_class_ids(documents(spark, [])) == {}
