"""Grouping and join helpers that keep partitions balanced when keys are skewed."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_SLICE_SETTING = "spark.certfleet.rowsPerSlice"
ROWS_PER_TASK_SETTING = "spark.certfleet.rowsPerTask"

# Only the hottest keys are salted. Any other key holds less than 0.1% of the rows.
_MAX_HOT_KEYS = 1_000
_MAX_SLICES = 4_096


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the hot key row threshold, which is also the target size of a slice (salt bucket)."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, "25000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the number of attempt-sized rows that one task can sort without spilling."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, "400000"))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return a task count that uses every core, with at most about ``get_rows_per_task`` rows each.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory that a sort needs, and
    never creates more tasks than the session's shuffle partitions.
    """
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def top_n_per_group(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark plans a limit on ``row_number`` as a group limit that also runs before the shuffle, so
    each task shuffles at most ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def first_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group, reducing before the shuffle like ``top_n_per_group``.

    Unlike ``min_by`` over a struct, this lets Spark prune unused columns.
    """
    return top_n_per_group(rows, group_by, order_by, 1, "_rank").drop("_rank")


def join_in_tasks(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, tasks: int
) -> DataFrame:
    """Sort-merge join large tables across at least ``tasks`` partitions.

    Neither side is broadcast, even if it is small on disk.
    """
    partitioned_table = table.repartition(tasks, *on).hint("merge")
    return rows.repartition(tasks, *on).join(partitioned_table, list(on), how)


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Join rows with potentially skewed join keys to a lookup table with one row per key.

    The result matches a plain ``left`` or ``inner`` join. Hot keys are salted with a hash of the
    row, so drop exact duplicates first. Only those keys are replicated in the lookup table.
    Detecting them eagerly scans ``rows`` once, so it should be cheap to read. Passing a known,
    small ``row_count`` skips that scan.
    """
    return _salted_join(rows, table, on, how, _find_hot_keys(rows, on, row_count))


def skew_join_each(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str = "left",
    row_count: int | None = None,
) -> DataFrame:
    """Apply a ``skew_join`` per key column (e.g. both ends of an edge), each to its own table.

    Any of the columns may be skewed. Hot keys are all detected on ``rows``, so no join runs twice.
    """
    joined = rows
    for join_key, table in tables.items():
        hot_keys = _find_hot_keys(rows, [join_key], row_count)
        joined = _salted_join(joined, table, [join_key], how, hot_keys)
    return joined


def skew_join_with_counts(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    count_column: str,
    how: str = "left",
    tasks: int | None = None,
) -> DataFrame:
    """Apply a ``skew_join`` to a materialized table with per-key row counts in ``count_column``.

    Hot keys are read from the table, avoiding an extra scan of ``rows``. The join uses at least
    ``tasks`` partitions if given; otherwise Spark chooses the partitioning.
    """
    hot_keys = _get_hot_key_slice_counts(
        table.select(F.xxhash64(*on), F.col(count_column).alias("count"))
    )
    return _salted_join(rows, table, on, how, hot_keys, tasks)


def broadcast_or_skew_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join a narrow table: broadcast it if it fits in one slice, else use ``skew_join``."""
    if table.count() <= get_rows_per_slice(rows.sparkSession):
        return rows.join(F.broadcast(table), list(on), "left")
    return skew_join(rows, table, on)


def _find_hot_keys(
    rows: DataFrame, on: Sequence[str], row_count: int | None
) -> dict[int, int]:
    if row_count is not None and row_count <= get_rows_per_slice(rows.sparkSession):
        return {}
    return _get_hot_key_slice_counts(rows.groupBy(F.xxhash64(*on)).count())


def _get_hot_key_slice_counts(key_counts: DataFrame) -> dict[int, int]:
    """Map the hottest keys' hashes to slice counts. A collision only causes unneeded salting."""
    slice_size = get_rows_per_slice(key_counts.sparkSession)
    hot_keys = (
        key_counts.filter(F.col("count") > slice_size)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return {
        key: min(math.ceil(count / slice_size), _MAX_SLICES)
        for key, count in hot_keys.collect()
    }


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
    tasks: int | None = None,
) -> DataFrame:
    join_fn = partial(join_in_tasks, tasks=tasks) if tasks else DataFrame.join
    if not hot_keys:
        return join_fn(rows, table, list(on), how)
    key_hash = F.xxhash64(*on)
    slice_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    # Spark map lookups are linear, so run the faster membership test first.
    num_slices = F.when(
        key_hash.isin(list(hot_keys)), slice_counts[key_hash]
    ).otherwise(1)
    salted_rows = rows.withColumn("_salt", F.pmod(F.hash(*rows.columns), num_slices))
    replicated_table = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_slices - 1))
    )
    return join_fn(salted_rows, replicated_table, [*on, "_salt"], how).drop("_salt")
