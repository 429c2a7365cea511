"""Test skew joins, ordering and graph algorithms against brute-force implementations."""

from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from certfleet.operators.graphs import connected_components, resolve_roots
from certfleet.operators.ordering import forward_fill, add_row_index
from certfleet.operators.skew import skew_join, broadcast_or_skew_join
from certfleet.operators.typos import find_one_edit_pairs
from tests.support.rows import collect_row_counts, create_df, collect_sorted_rows


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_regular_join(cramped_spark, how):
    keys = ["hot"] * 50 + [None] * 20 + ["hot but unknown"] * 20 + ["rare", "unknown"]
    df = create_df(cramped_spark, "id int, key string", enumerate(keys))
    lookup_df = create_df(
        cramped_spark, "key string, value int", [("hot", 1), ("rare", 2), (None, 3)]
    )
    assert collect_row_counts(
        skew_join(df, lookup_df, ["key"], how)
    ) == collect_row_counts(df.join(lookup_df, "key", how))


@pytest.mark.parametrize("table_rows", [3, 30])
def test_broadcast_or_skew_join_matches_left_join_with_either_strategy(
    cramped_spark, table_rows
):
    df = create_df(
        cramped_spark, "id int, key int", enumerate([1] * 40 + [2, 25, 99, None])
    )
    lookup_df = create_df(
        cramped_spark, "key int, value int", [(key, -key) for key in range(table_rows)]
    )
    assert collect_row_counts(
        broadcast_or_skew_join(df, lookup_df, ["key"])
    ) == collect_row_counts(df.join(lookup_df, "key", "left"))


def test_row_index_is_sequential_across_partitions(cramped_spark):
    values = Random(1).sample(range(1000), 200)
    df = create_df(cramped_spark, "value int", zip(values))
    indexed_df = add_row_index(df, [F.desc("value")], "number")
    assert collect_sorted_rows(indexed_df, "number", "value") == list(
        enumerate(sorted(values, reverse=True))
    )


@pytest.mark.parametrize("share_with_value", [0.01, 0.3])
def test_forward_fill_crosses_partitions_but_not_groups(
    cramped_spark, share_with_value
):
    rng = Random(2)
    groups = rng.choices(["a", "hot", "z", None], weights=[1, 12, 1, 1], k=400)
    rows = [
        (time, group, time if rng.random() < share_with_value else None)
        for time, group in enumerate(groups)
    ]
    expected, last_values = [], {}
    for time, group, value in rows:
        last_values[group] = last_values.get(group) if value is None else value
        expected.append((time, group, last_values[group]))

    rng.shuffle(rows)
    df = create_df(cramped_spark, "time int, group string, value int", rows)

    assert (
        collect_sorted_rows(forward_fill(df, ["group"], ["time"], "value")) == expected
    )


@pytest.mark.parametrize(
    ("session", "depth"), [("spark", 36), ("spark", 300), ("cramped_spark", 16)]
)
def test_resolve_roots_handles_deep_chains_and_detects_cycles(request, session, depth):
    chain = {node: node - 1 for node in range(1, depth + 1)}
    star = dict.fromkeys(range(1000, 1030), 2)
    cycles = {-1: -1, -2: -3, -3: -4, -4: -2} | {
        node: node + 1 for node in range(-50, -4)
    }
    edges_df = create_df(
        request.getfixturevalue(session),
        "node int, target int",
        (chain | star | cycles).items(),
    )

    assert collect_sorted_rows(resolve_roots(edges_df)) == sorted(
        [(node, 0, node) for node in chain]
        + [(node, 0, 3) for node in star]
        + [(node, None, None) for node in cycles]
    )


def test_connected_components_match_label_propagation(spark):
    rng = Random(3)
    long_path = list(pairwise(rng.sample(range(200), 200)))
    star = [(399, leaf) for leaf in range(300, 399)]
    random_edges = [
        (rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)
    ]
    edges = [*long_path, *star, *random_edges, (900, 900)]

    labels = {node: node for edge in edges for node in edge}
    while any(labels[left] != labels[right] for left, right in edges):
        for left, right in edges:
            labels[left] = labels[right] = min(labels[left], labels[right])

    components_df = connected_components(create_df(spark, "left int, right int", edges))
    assert collect_sorted_rows(components_df) == sorted(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


def test_one_edit_pairs_match_brute_force(spark):
    alphabet = "a.ü🔒"
    names = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product(alphabet, repeat=size)
    ]
    left = [*Random(4).sample(names, 120), "a" * 500 + "ü" + "a" * 500]
    right = [*Random(5).sample(names, 120), "a" * 1000, "a" * 1001]

    def generate_edits(name: str) -> set[str]:
        return {
            name[:pos] + letter + name[pos + num_deleted :]
            for pos, letter, num_deleted in product(
                range(len(name) + 1), ["", *alphabet], (0, 1)
            )
        } - {name}

    pairs_df = find_one_edit_pairs(
        *(create_df(spark, "name string", zip(side)) for side in (left, right))
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (a, b) for a in left for b in generate_edits(a).intersection(right)
    )
