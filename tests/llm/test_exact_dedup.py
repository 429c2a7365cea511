"""Tests for exact deduplication using the perfect hash index."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from certfleet.llm import exact_dedup, queries, sql
from certfleet.llm.exact_dedup import (
    build_digest_index,
    find_exact_duplicates,
    deduplicate_against_index,
)
from certfleet.llm.perfect_hash import PerfectHash, build_levels
from tests.llm.support import collect_by_id, documents, with_conflicting_columns
from tests.support.sql_comparison import connect, diff_tables


@pytest.mark.parametrize("count", [1, 2, 17, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 4), np.uint64)
    keys[:, :3] = keys[0, :3]
    levels = build_levels(keys)
    assert sorted(PerfectHash(levels).slots(keys)) == list(range(count))
    assert PerfectHash(levels).slots(~keys).max() < count
    assert 8 * sum(map(len, levels)) < 4 * count + 64


def test_exact_duplicates_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = connect(data_dir).sql(sql.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert diff_tables(queries.exact_copies(spark, data_dir).toArrow(), expected) == ""


def test_handles_edge_cases_and_hot_key(cramped_spark):
    long_text = "word " * 300_000
    rows = [
        (9, "a \t\nb"),
        (3, "a b"),
        (4, " a b"),
        (5, "A b"),
        (6, "a\N{NO-BREAK SPACE}b"),
    ]
    rows += [
        (7, None),
        (8, ""),
        (10, "\n"),
        (11, long_text + "x"),
        (12, long_text + "y"),
        (13, long_text + "x"),
    ]
    rows += [(None, "a b"), (-2, "twice"), (-2, "twice"), (2**63 - 1, "a\x0bb")]
    rows += [(100 + i, "hot") for i in range(40)]
    docs = with_conflicting_columns(
        documents(cramped_spark, rows), "digest", "shard", "keep_id"
    )
    result = find_exact_duplicates(docs, slots_per_shard=3).collect()

    expected = [
        (9, 3, 3),
        (3, 3, 3),
        (2**63 - 1, 3, 3),
        (4, 4, 1),
        (5, 5, 1),
        (6, 6, 1),
        (7, 7, 2),
    ]
    expected += [
        (8, 7, 2),
        (10, 10, 1),
        (11, 11, 2),
        (12, 12, 1),
        (13, 11, 2),
        *[(-2, -2, 2)] * 2,
    ]
    expected += [(100 + i, 100, 40) for i in range(40)]
    assert sorted(row[:3] for row in result) == sorted(expected)
    assert all(row.kept == (row.doc_id == row.keep_id) for row in result)
    actual = {row.text_sha256 for row in result if row.keep_id == 3}
    assert actual == {hashlib.sha256(b"a b").hexdigest()}


def test_stored_index_drops_known_texts_and_groups_new_texts_separately(
    spark, tmp_path
):
    history = documents(spark, [(1000 + i, f"old {i % 200}") for i in range(300)])
    build_digest_index(history, slots_per_shard=20).write.parquet(
        str(tmp_path / "index")
    )
    new_rows = [(1, "old  7"), *((2 + i, f"new {i // 2}") for i in range(200))]
    result = collect_by_id(
        deduplicate_against_index(
            documents(spark, new_rows), spark.read.parquet(str(tmp_path / "index"))
        )
    )

    history_match = result.pop(1)
    assert (history_match.keep_id, history_match.kept, history_match.in_history) == (
        1007,
        False,
        True,
    )
    actual = {row.doc_id: row.keep_id for row in result.values()}
    assert actual == {n: n // 2 * 2 for n in range(2, 202)}
    assert not any(row.in_history for row in result.values())


def test_ignores_index_entries_for_updated_or_deleted_documents(spark):
    index = build_digest_index(
        documents(spark, [(1, "stays"), (2, "changes"), (3, "goes")])
    )
    history = documents(spark, [(1, "stays"), (2, "changed")])
    new_docs = documents(
        spark, [(4, "stays"), (5, "changes"), (6, "goes"), (7, "goes")]
    )
    result = (
        deduplicate_against_index(new_docs, index, history)
        .drop("kept", "text_sha256")
        .collect()
    )
    assert sorted(result) == [
        (4, 1, 1, True),
        (5, 5, 1, False),
        (6, 6, 2, False),
        (7, 6, 2, False),
    ]


def test_digest_collisions_do_not_merge_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "_digest", lambda text: F.lit(bytes(32)))
    result = find_exact_duplicates(
        documents(spark, enumerate(["a b", "c", "a\nb", "d", "c"]))
    ).collect()
    expected = [(0, 0, 2), (1, 1, 2), (2, 0, 2), (3, 3, 1), (4, 1, 2)]
    assert sorted(row[:3] for row in result) == expected


def test_handles_empty_input_and_empty_index(spark):
    empty_docs = documents(spark, [])
    assert find_exact_duplicates(empty_docs).count() == 0
    result = deduplicate_against_index(
        documents(spark, [(2, "a"), (1, "a")]), build_digest_index(empty_docs)
    )
    assert [row.keep_id for row in result.collect()] == [1, 1]
