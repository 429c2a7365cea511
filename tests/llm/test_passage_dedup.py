"""Test passage deduplication against a brute-force sliding-window search."""

import random

import pytest

from certfleet.llm import passage_dedup, queries
from certfleet.llm.corpus import read_table
from certfleet.llm.passage_dedup import remove_duplicate_passages
from tests.llm.support import (
    collect_by_id,
    documents,
    random_words,
    text,
    with_conflicting_columns,
)


def brute_force_remaining_words(
    rows: list[tuple], min_words: int
) -> dict[int, list[str]]:
    first_doc_ids, remaining_words = {}, {}
    for doc_id, body in sorted(rows):
        words, removed_positions = body.split(), set()
        for start in range(len(words) - min_words + 1):
            if (
                first_doc_ids.setdefault(
                    hash(tuple(words[start : start + min_words])), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + min_words))
        remaining_words[doc_id] = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
    return remaining_words


def collect_remaining_words(df) -> dict[int, list[str]]:
    return {doc_id: row.text.split() for doc_id, row in collect_by_id(df).items()}


def test_sample_corpus_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert collect_remaining_words(
        queries.unrepeated_texts(spark, data_dir)
    ) == brute_force_remaining_words(rows, 50)


@pytest.mark.parametrize(("min_words", "anchor_words"), [(9, 3), (8, 8)])
def test_split_anchor_groups_match_brute_force(
    cramped_spark, monkeypatch, min_words, anchor_words
):
    session = cramped_spark.newSession()
    rng = random.Random(min_words)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "23")
    monkeypatch.setattr(passage_dedup, "_SUFFIXES_PER_SLICE", 30)
    rows = [
        (doc_id, text(rng.choices("aabbc", k=rng.randint(0, 60))))
        for doc_id in range(200)
    ]
    rows += [(200, "a " * 40), (201, "a b " * 30), (202, "c " + "a " * 12)]
    result_df = remove_duplicate_passages(
        documents(session, rows), min_words, anchor_words
    )
    assert collect_remaining_words(result_df) == brute_force_remaining_words(
        rows, min_words
    )


def test_frequent_passage_does_not_materialize_a_row_per_window(spark, monkeypatch):
    row_counts = {}
    materialize = passage_dedup.materialize

    def materialize_and_count(df, label):
        materialized_df = materialize(df, label)
        row_counts[label] = materialized_df.count()
        return materialized_df

    monkeypatch.setattr(passage_dedup, "materialize", materialize_and_count)
    passage = random_words(0, 60)
    rows = [
        (i, text(random_words(2 * i, 40), passage, random_words(2 * i + 1, 40)))
        for i in range(1, 3_000)
    ]
    result_df = remove_duplicate_passages(documents(spark, rows))
    assert collect_remaining_words(result_df) == brute_force_remaining_words(rows, 50)
    anchor_count = row_counts.pop("anchors")
    assert sum(row_counts.values()) < anchor_count


def test_deduplicates_windows_with_frequent_left_and_right_context_across_tasks(
    spark, monkeypatch
):
    session = spark.newSession()
    rng = random.Random(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    monkeypatch.setattr(passage_dedup, "_SUFFIXES_PER_SLICE", 10)
    shared_words = random_words(0, 10)
    contexts = [random_words(seed, seed % 9) for seed in range(1, 25)]
    rows = [
        (
            doc_id,
            text(
                random_words(100 + doc_id, 3),
                rng.choice(contexts),
                shared_words,
                rng.choice(contexts),
            ),
        )
        for doc_id in rng.sample(range(400), 400)
    ]
    result_df = remove_duplicate_passages(documents(session, rows), 14, 4)
    assert collect_remaining_words(result_df) == brute_force_remaining_words(rows, 14)


def test_handles_edge_case_rows(spark):
    passage = random_words(1, 50)
    long_passage = random_words(2, 100_000)
    intra_doc_passage = random_words(3, 60)
    rows = [
        (1, text(passage)),
        (2, "Before.\n" + "\t".join(passage) + "\n\nAfter."),
        (3, text(passage[:49], ["differs"])),
        (4, f"  {text(passage)} "),
        (5, None),
        (6, ""),
        (7, text(intra_doc_passage, intra_doc_passage)),
        (8, text(long_passage, passage)),
        *[(9, text(["Twice"], long_passage[-70:]))] * 2,
        (9, "another text under that id"),
        (None, text(passage)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "found", "version", "spans"
    )
    result_df = remove_duplicate_passages(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "found",
        "version",
        "spans",
        "removed_words",
    ]
    result_rows = result_df.collect()
    assert sorted(
        (row.doc_id, row.text, row.spans, row.removed_words) for row in result_rows
    ) == [
        (*rows[0], [], 0),
        (2, "Before.\nAfter.", [(1, 51)], 50),
        (*rows[2], [], 0),
        (4, "", [(0, 50)], 50),
        (5, None, [], 0),
        (6, "", [], 0),
        (*rows[6], [], 0),
        (8, text(long_passage), [(100_000, 100_050)], 50),
        *[(9, "Twice", [(1, 71)], 70)] * 2,
        (9, "another text under that id", [], 0),
    ]
    assert {(row.row, row.found, row.version) for row in result_rows} == {("mine",) * 3}


def test_handles_empty_input(spark):
    assert remove_duplicate_passages(documents(spark, [])).count() == 0
