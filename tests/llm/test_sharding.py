"""Test shard assignment with the weighted hash tree."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from certfleet.llm import queries
from certfleet.llm.corpus import read_table
from certfleet.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    add_shard,
    write_shards,
)
from tests.llm.support import collect_by_id, documents, with_conflicting_columns

NUM_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree) -> Counter:
    grouped = spark.range(NUM_KEYS).groupBy(
        shard_for_key(F.col("id"), old_tree).alias("old"),
        shard_for_key(F.col("id"), new_tree).alias("new"),
    )
    return Counter({(old, new): count for old, new, count in grouped.count().collect()})


def assert_contiguous_positions(rows) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignment_is_proportional_to_weight_and_independent_of_tree_order(spark):
    tree = [
        Shard(0, "a", "x", 1),
        Shard(7, "a", "x", 2),
        Shard(2, "a", "y", 3),
        Shard(3, "b", "x", 4),
    ]
    tree.append(Shard(4, "c", "x", 0))
    fractions = {
        pair: count / NUM_KEYS
        for pair, count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert fractions == pytest.approx(
        {(0, 0): 0.1, (7, 7): 0.2, (2, 2): 0.3, (3, 3): 0.4}, abs=0.01
    )


def test_adding_a_shard_moves_rows_only_to_the_new_shard(spark):
    tree = build_uniform_tree(40)
    for new_shard_id in (40, 41):
        old_tree, tree = tree, add_shard(tree)
        move_counts = {
            pair: count
            for pair, count in count_shard_moves(spark, old_tree, tree).items()
            if pair[0] != pair[1]
        }
        assert {new for _, new in move_counts} == {new_shard_id}
        assert sum(move_counts.values()) == pytest.approx(
            NUM_KEYS / (new_shard_id + 1), rel=0.1
        )


def test_increasing_shard_weight_moves_rows_only_into_its_subtrees(spark):
    old_tree = build_uniform_tree(40)
    new_tree = [replace(old_tree[0], weight=3), *old_tree[1:]]
    for old, new in count_shard_moves(spark, old_tree, new_tree):
        if old_tree[old].region != old_tree[new].region:
            assert old_tree[new].region == old_tree[0].region
        elif old_tree[old].rack != old_tree[new].rack:
            assert old_tree[new].rack == old_tree[0].rack
        else:
            assert new in (old, 0)


def test_shards_sample_corpus_without_python_udfs(spark, data_root, capsys):
    data_dir = str(data_root / "sf0.01")
    result_df = queries.document_shards(spark, data_dir)
    assignments = collect_by_id(result_df)
    docs_by_id = collect_by_id(read_table(spark, data_dir, "documents"))
    encoded_by_id = {doc_id: row.text.encode() for doc_id, row in docs_by_id.items()}
    expected = {
        doc_id: (len(data) + 16, zlib.crc32(data))
        for doc_id, data in encoded_by_id.items()
    }
    assert {
        doc_id: (row.size, row.text_crc32) for doc_id, row in assignments.items()
    } == expected
    assert {row.shard for row in assignments.values()} == set(range(40))
    assert all(row.grown_shard in (row.shard, 40) for row in assignments.values())
    assert_contiguous_positions(assignments.values())
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "SinglePartition")
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a"),
        (None, None),
        (1, "twice"),
        (1, "twice"),
        (-5, ""),
        (2, "x" * 2_000_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "row", "order", "slice", "count", "slot"
    )
    result_df = assign_shards(docs_df, build_uniform_tree(2))
    assert result_df.columns == [
        "doc_id",
        "text",
        "row",
        "order",
        "slice",
        "count",
        "shard",
        "slot",
    ]
    assignments = result_df.collect()
    assert Counter(row[:2] for row in assignments) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in assignments}) == 4
    assert_contiguous_positions(assignments)
    assert assign_shards(documents(spark, []), build_uniform_tree(2)).count() == 0


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, "a", "x", 0)], [Shard(0, "a", "x"), Shard(0, "b", "x")]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def test_slot_maps_to_part_file_and_row_index(spark, tmp_path):
    rows = [
        *((doc_id, f"text {doc_id}") for doc_id in range(90)),
        (5, "text 5"),
        (None, None),
        (99, ""),
    ]
    assigned_df = assign_shards(
        with_conflicting_columns(documents(spark, rows), "part"), build_uniform_tree(3)
    )
    write_shards(assigned_df, f"{tmp_path}/shards", rows_per_file=8)
    for row in assigned_df.collect():
        part, row_index = divmod(row.slot, 8)
        [file] = tmp_path.glob(f"shards/shard={row.shard}/part={part}/*.parquet")
        stored_row = pq.ParquetFile(file).read().to_pylist()[row_index]
        assert stored_row == {"doc_id": row.doc_id, "text": row.text, "slot": row.slot}
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(rows)


def test_empty_write_creates_no_data_files_and_rejects_existing_path(spark, tmp_path):
    empty_df = assign_shards(documents(spark, []), build_uniform_tree(3))
    write_shards(empty_df, f"{tmp_path}/shards")
    assert not list(tmp_path.rglob("*.parquet"))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(empty_df, f"{tmp_path}/shards")
