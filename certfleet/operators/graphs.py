"""Iterative graph algorithms with no depth limit, checkpointed to the shared workspace."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.operators.skew import skew_join, skew_join_each
from certfleet.sources.workspace import materialize_with_metrics

# Checkpoint interval for ``iterate_until_converged``: writing a small table costs more than a join.
_STEPS_PER_CHECKPOINT = 5

_EDGE_COLUMNS = ("left", "right")


def resolve_roots(pointers: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping over ``(node, target)`` rows, one per node.

    Returns ``node``, ``root`` and ``hops``. The last two are null if the path enters a cycle.
    Each iteration extends a path by the path starting at its target, doubling its length, so all
    active paths have the same length. If no path terminated one hop short of that length, all
    active paths enter cycles: a longer acyclic path would have a node at exactly that depth.
    """
    active, metrics = _materialize_walks(
        pointers.withColumns({"hops": F.lit(1).cast("long"), "ended": F.lit(False)})
    )
    resolved = active.limit(0)
    while metrics["walking"] and metrics["shortfall"] == 1:
        extended, metrics = _materialize_walks(
            _extend_walks(active, resolved, metrics["walking"])
        )
        resolved = resolved.unionByName(extended.filter("ended"))
        active = extended.filter(~F.col("ended"))
    return resolved.select("node", F.col("target").alias("root"), "hops").unionByName(
        active.select("node"), allowMissingColumns=True
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes of undirected ``(left, right)`` edges with the smallest node in their component.

    Returns ``node`` and ``component``, excluding each component's smallest node. Each pass links
    nodes to their smallest neighbour and contracts the resulting trees. A node not merged in one
    pass must be merged in the next, so the node count at least halves every two passes.
    """
    edges, metrics = _materialize_edges(edges)
    components = edges.toDF("node", "root").limit(0)
    passes = 0
    while metrics["rows"]:
        parents = edges.groupBy(F.col("right").alias("node")).agg(
            F.min("left").alias("target")
        )
        roots = resolve_roots(parents).drop("hops")
        components = components.unionByName(roots)
        passes = passes + 1
        roots_by_side = {c: roots.toDF(c, f"{c}_root") for c in _EDGE_COLUMNS}
        edges = skew_join_each(edges, roots_by_side, row_count=metrics["rows"])
        contracted = edges.withColumns(
            {c: F.coalesce(f"{c}_root", c) for c in _EDGE_COLUMNS}
        )
        edges, metrics = _materialize_edges(contracted)
    if passes > 1:
        # A root from an earlier pass may have been merged into another tree in a later pass.
        components = resolve_roots(components.toDF("node", "target"))
    return components.select("node", F.col("root").alias("component"))


def iterate_until_converged(
    df: DataFrame, step: Callable[[DataFrame], DataFrame], **aggregates: Column
) -> DataFrame:
    """Apply ``step`` to a small DataFrame until it reaches a fixed point.

    Convergence is detected from the row count and the given aggregates, so ``step`` may only add
    rows and change each aggregated value monotonically.
    """
    previous_metrics = None
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            df = step(df)
        df, metrics = materialize_with_metrics(df, "until-stable", **aggregates)
        if metrics == previous_metrics:
            return df
        previous_metrics = metrics


def _extend_walks(
    active: DataFrame, resolved: DataFrame, active_count: int
) -> DataFrame:
    """Run one pointer-jumping step. Walks already at a root are only marked as ended."""
    successors = active.unionByName(resolved).select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("onward"),
    )
    output_columns = [
        "node",
        F.coalesce("onward.target", "target").alias("target"),
        (F.col("hops") + F.coalesce("onward.hops", F.lit(0))).alias("hops"),
        F.coalesce("onward.ended", F.lit(True)).alias("ended"),
    ]
    return skew_join(active, successors, ["target"], row_count=active_count).select(
        output_columns
    )


def _materialize_walks(walks: DataFrame) -> tuple[DataFrame, dict]:
    max_resolved_hops = F.max(F.when(F.col("ended"), F.col("hops")).otherwise(0))
    return materialize_with_metrics(
        walks,
        "walks",
        walking=F.count_if(~F.col("ended")),
        shortfall=F.max("hops") - max_resolved_hops,
    )


def _materialize_edges(edges: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize distinct edges, normalized to ``left < right`` and with self-loops removed."""
    normalized = edges.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return materialize_with_metrics(normalized.distinct(), "edges")
