"""Test the top-k threshold algorithm against brute-force search."""

import math
import random

import numpy as np

from certfleet.llm import queries, sql
from certfleet.llm.top_k import SortedLists, quantize, top_k_inner_product
from tests.llm.support import with_conflicting_columns
from tests.support.sql_comparison import connect, diff_tables


def create_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(query_rows, candidate_rows, k) -> list[tuple]:
    matches = []
    for query_id, query in query_rows:
        scored = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(matches)


def test_nearest_neighbours_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    expected = connect(data_dir).sql(sql.NEAREST_VECTORS_SQL).to_arrow_table()
    assert (
        diff_tables(queries.nearest_vectors(spark, data_dir).toArrow(), expected) == ""
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_blocks(spark):
    rng = random.Random(3)
    rows = [(vec_id, [rng.randint(-3, 3) for _ in range(3)]) for vec_id in range(200)]
    rows += [(200 + i, [3, 3, -3]) for i in range(100)]
    rows += [
        (-1, [0, 0, 0]),
        (-2, []),
        (-3, [2]),
        (-4, [1, 1, 1, 9]),
        (-5, [2**55 + 1, 0, 1]),
    ]
    query_rows = rows[::7] + rows[-5:]
    invalid_rows = [(None, [9, 9, 9]), (500, None), (501, [9, None, 9])]
    candidates_df = with_conflicting_columns(
        create_vectors_df(spark, rows + rows[:50] + invalid_rows), "score", "rank"
    )
    result_df = top_k_inner_product(
        create_vectors_df(spark, query_rows + invalid_rows),
        candidates_df,
        k=4,
        block_size=40,
    )
    assert sorted(map(tuple, result_df.collect())) == brute_force_top_k(
        dict(query_rows).items(), rows, 4
    )


def test_search_terminates_early_using_upper_bound():
    points = np.random.default_rng(0).integers(-1000, 1000, (20_000, 2)).astype(float)
    ids = np.arange(len(points))
    matches, scored_count = SortedLists(ids, points).search(ids[:3], points[:3], 5)
    rows = list(zip(ids.tolist(), points.astype(int).tolist()))
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[:3], rows, 5)
    }
    assert {tuple(match.values()) for match in matches} == expected
    assert scored_count < len(points) / 4


def test_quantize_floors_values_and_drops_invalid_embeddings(spark):
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None, 1.0]),
        (4, [math.nan]),
        (5, [-math.inf]),
    ]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(row) for row in quantize(embeddings_df).collect()] == [(1, [128, -1])]


def test_handles_small_or_empty_input_and_clamps_int64_overflow(spark):
    vectors_df = create_vectors_df(spark, [(1, [2**40]), (2, [2**40])])
    empty_df = create_vectors_df(spark, [])
    actual = sorted(top_k_inner_product(vectors_df, vectors_df).collect())
    assert actual == [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)]
    assert (
        top_k_inner_product(vectors_df, empty_df).count()
        == top_k_inner_product(empty_df, vectors_df).count()
        == 0
    )
