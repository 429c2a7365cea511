"""Assign documents to shards by traversing a weighted tree of regions, racks and shards.

Each level uses weighted rendezvous hashing to select the child with the highest score, as in
Weil et al., "CRUSH" (2006). A score depends only on the document and the child's name and weight,
so changing weights moves documents only into or out of the affected subtrees.
Only built-in Spark expressions are used.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.llm.corpus import get_shuffle_partitions

_TREE_LEVEL_SCHEMA = "array<array<struct<node: int, seed: long, weight: double>>>"
_MAX_SLICES = 100_000


@dataclass(frozen=True)
class Shard:
    """A leaf node that receives documents in proportion to its weight. Zero weight drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, racks_per_region: int = 2, shards_per_rack: int = 5
) -> list[Shard]:
    """Build equally weighted shards, numbered from 0, filling racks and regions in order."""
    racks = [shard_number // shards_per_rack for shard_number in range(num_shards)]
    return [
        Shard(shard_number, f"region-{rack // racks_per_region}", f"rack-{rack}")
        for shard_number, rack in enumerate(racks)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Add a shard in its own region, so that documents move only into the new shard.

    Adding it to an existing rack would also move documents to other shards in that rack and region.
    """
    shard_number = max(shard.number for shard in tree) + 1
    return [
        *tree,
        Shard(shard_number, f"annex-{shard_number}", f"annex-{shard_number}", weight),
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for a key. All null keys map to the same shard."""
    node = F.lit(0)
    for level in _build_tree_levels(tree):
        node = _choose_weighted_child(
            key, F.from_json(F.lit(json.dumps(level)), _TREE_LEVEL_SCHEMA)[node]
        )
    return node


def assign_shards(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Assign each row a ``shard`` by ``doc_id`` and a contiguous, zero-based ``slot`` within it.

    Slots are ordered by id hash, giving each shard a pseudorandom row order. Each shard is split
    into slices that are numbered in parallel. Rows with duplicate or null ids get the same shard
    and adjacent slots. Existing ``shard`` and ``slot`` columns are replaced; others pass through.

    Text does not affect placement, even if null, empty or long. Empty input returns no rows.
    """
    passthrough_cols = docs.drop("shard", "slot").columns
    key = F.col("doc_id").cast("long")
    num_slices = max(
        min(get_shuffle_partitions(docs), _MAX_SLICES // max(len(tree), 1)), 1
    )
    sharded = docs.select(
        F.struct(*passthrough_cols).alias("row"),
        shard_for_key(key, tree).alias("shard"),
        _uniform_hash(key).alias("order"),
    ).withColumn("slice", F.floor(F.col("order") * num_slices))

    # The offset table reads only the ids and has one row per slice, regardless of corpus size.
    shard_window = Window.partitionBy("shard").orderBy("slice")
    first_slot = (F.sum("count").over(shard_window) - F.col("count")).alias(
        "first_slot"
    )
    slice_offsets = (
        sharded.groupBy("shard", "slice").count().select("shard", "slice", first_slot)
    )

    row_number = F.row_number().over(
        Window.partitionBy("shard", "slice").orderBy("order", "row.doc_id")
    )
    return sharded.join(F.broadcast(slice_offsets), ["shard", "slice"], "left").select(
        "row.*", "shard", (F.col("first_slot") + row_number - 1).alias("slot")
    )


def write_shards(
    assigned: DataFrame, output_dir: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to Parquet, partitioned as ``shard=S/part=P``.

    Part ``P`` holds ``rows_per_file`` slots in order, starting at ``P * rows_per_file``, so a
    loader can locate any slot without an index. Large shards are written in parallel. An existing
    ``part`` column is replaced, and empty input writes no data files. Fails if ``output_dir``
    already exists.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    parts = assigned.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    sorted_parts = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_parts.write.partitionBy("shard", "part").parquet(
        output_dir, mode="errorifexists"
    )


def _choose_weighted_child(key: Column, children: Column) -> Column:
    """Select a child by rendezvous hashing, with probability proportional to its weight."""

    def score_child(child: Column) -> Column:
        return F.struct(
            F.log(_uniform_hash(key, child.seed)) / child.weight,
            child.node.alias("node"),
        )

    return F.array_max(F.transform(children, score_child))["node"]


def _uniform_hash(*cols: Column) -> Column:
    """Hash the columns to a value in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def _build_tree_levels(tree: Sequence[Shard]) -> list[list[list[dict]]]:
    """Return each level's nodes grouped by parent. Leaves are identified by shard number."""
    weights = {(shard.region, shard.rack, shard.number): shard.weight for shard in tree}
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must be distinct")
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("no weight may be negative, and one must be positive")
    levels, parents = [], {(): 0}
    for depth in (1, 2, 3):
        subtree_weights: Counter = Counter()
        for path, weight in sorted(weights.items()):
            subtree_weights[path[:depth]] += weight
        nodes = {
            path: path[-1] if depth == 3 else i
            for i, path in enumerate(+subtree_weights)
        }
        children: list[list[dict]] = [[] for _ in parents]
        for path, node in nodes.items():
            seed = int(hashlib.sha256(json.dumps(path).encode()).hexdigest()[:15], 16)
            child = {"node": node, "seed": seed, "weight": float(subtree_weights[path])}
            children[parents[path[:-1]]].append(child)
        levels.append(children)
        parents = nodes
    return levels
