"""Cumulative computations over groups too large for one task, up to a whole table.

A window function processes each group in a single task. These operators instead range-partition
the rows into equally sized slices, regardless of group boundaries. Each slice is processed
independently, and one summary row per slice carries the running state forward. There is one slice
per shuffle partition, so the summaries are small enough to sort in one task and to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from certfleet.sources.workspace import materialize

_SLICE_COLUMN = "_slice"


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Add a global, zero-based row index in the given sort order."""
    sliced_df = _assign_range_slices(df, order_by)
    slice_offset = F.coalesce(F.sum("count").over(_preceding_slices_window()), F.lit(0))
    offsets = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .count()
        .select(_SLICE_COLUMN, slice_offset.alias("_offset"))
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(_SLICE_COLUMN).orderBy(*order_by)
    )
    return (
        _repartition_by_slice(sliced_df)
        .join(F.broadcast(offsets), _SLICE_COLUMN)
        .withColumn(index_column, F.col("_offset") + slice_row_number - 1)
        .select(*df.columns, index_column)
    )


def forward_fill(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], column: str
) -> DataFrame:
    """Fill each null in ``column`` with the last preceding non-null value in its group.

    Applied to a union of two tables, this is an as-of join that generates no candidate pairs. Null
    group keys compare equal, and an empty ``group_by`` treats the whole table as one group.
    """
    sliced_df = _assign_range_slices(df, [*group_by, *order_by])
    group_key = F.struct(F.lit(0), *group_by)
    last_value = F.max_by(
        F.struct(group_key.alias("group"), F.col(column).alias("value")),
        F.when(F.col(column).isNotNull(), F.struct(*group_by, *order_by)),
    )
    carryover_df = (
        sliced_df.groupBy(_SLICE_COLUMN)
        .agg(last_value.alias("_handed"))
        .withColumn(
            "_handed",
            F.last("_handed", ignorenulls=True).over(_preceding_slices_window()),
        )
    )
    fill_window = (
        Window.partitionBy(_SLICE_COLUMN, *group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    carryover_value = F.when(
        F.col("_handed.group") == group_key, F.col("_handed.value")
    )
    return (
        _repartition_by_slice(sliced_df)
        .withColumn(column, F.last(column, ignorenulls=True).over(fill_window))
        .join(F.broadcast(carryover_df), _SLICE_COLUMN)
        .withColumn(column, F.coalesce(column, carryover_value))
        .select(*df.columns)
    )


def _assign_range_slices(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Assign slice IDs. Range bounds are sampled, so the IDs are materialized to stay stable."""
    partitioned_df = df.repartitionByRange(_get_slice_count(df), *order_by)
    return materialize(
        partitioned_df.withColumn(_SLICE_COLUMN, F.spark_partition_id()), "slices"
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Give each slice its own partition for windowing. Hashing would put several in one task."""
    return sliced_df.repartitionById(_get_slice_count(sliced_df), _SLICE_COLUMN)


def _get_slice_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _preceding_slices_window() -> WindowSpec:
    return Window.orderBy(_SLICE_COLUMN).rowsBetween(Window.unboundedPreceding, -1)
