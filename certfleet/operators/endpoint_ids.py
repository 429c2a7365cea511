"""Stable surrogate keys for host tables that have only a hostname and a port."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certfleet.operators.ordering import add_row_index
from certfleet.operators.skew import broadcast_or_skew_join, get_rows_per_slice
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize

_NATURAL_KEY_COLUMNS = ("hostname", "port", "copy_no")
_REGISTRY_SCHEMA = "hostname string, port int, copy_no bigint, endpoint_id bigint"


class EndpointRegistry:
    """Persistent mapping from the natural key ``(hostname, port, copy_no)`` to an endpoint ID.

    IDs are independent of row order, duplicate rows each get their own ID, and an endpoint that is
    removed and re-added keeps its ID. IDs are sequential rather than hashed to avoid collisions.
    Key comparison is exact and null-safe.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = ParquetTable(spark, path, _REGISTRY_SCHEMA)

    def identify(self, hosts: DataFrame) -> DataFrame:
        """Assign IDs to one host list and return ``endpoint_id``, ``hostname`` and ``port``."""
        with_ids = self.identify_lists(
            hosts.select(F.lit(1).alias("list_no"), "hostname", "port")
        )
        return with_ids.select("endpoint_id", "hostname", "port")

    def identify_lists(self, snapshots: DataFrame) -> DataFrame:
        """Add ``copy_no`` and ``endpoint_id``, as if processing snapshots in ``list_no`` order."""
        hosts = materialize(_number_duplicates(snapshots), "listed-copies")
        existing = self._table.read()
        new_keys = (
            hosts.groupBy(*_NATURAL_KEY_COLUMNS)
            .agg(F.min("list_no").alias("list_no"))
            .withColumn("identity", _natural_key())
            .join(existing.select(_natural_key()), "identity", "left_anti")
        )
        next_id = (existing.agg(F.max("endpoint_id")).first()[0] or 0) + 1
        indexed = add_row_index(
            new_keys.drop("identity"), ["list_no", *_NATURAL_KEY_COLUMNS], "number"
        )
        self._table.append(indexed.withColumn("endpoint_id", F.col("number") + next_id))

        ids = self._table.read().select(_natural_key(), "endpoint_id")
        return (
            hosts.withColumn("identity", _natural_key())
            .join(ids, "identity")
            .drop("identity")
        )


def build_host_snapshots(results: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build a host snapshot per stored run, numbered by ``list_no``, with the current list last."""
    history = results.filter(F.col("run_date").isNotNull()).select(
        "run_date", "hostname", "port"
    )
    # One row per run, so the unpartitioned window is small.
    list_no = F.row_number().over(Window.orderBy("run_date"))
    runs = materialize(
        history.select("run_date").distinct().withColumn("list_no", list_no), "lists"
    )
    current = hosts.select(F.lit(runs.count() + 1).alias("list_no"), "hostname", "port")
    return current.unionByName(
        broadcast_or_skew_join(history, runs, ["run_date"]).drop("run_date")
    )


def write_snapshots_with_ids(snapshots: DataFrame, path: str) -> DataFrame:
    """Write each snapshot with its endpoint IDs as a host table under ``lists/list_no=N``.

    Returns all stored snapshots, with ``first_list_no`` set to the first one containing each ID.
    """
    spark = snapshots.sparkSession
    table = ParquetTable(
        spark, f"{path}/lists", f"list_no int, {_REGISTRY_SCHEMA}", "list_no"
    )
    with_ids = EndpointRegistry(spark, f"{path}/endpoint_ids").identify_lists(snapshots)
    table.replace_partitions(with_ids.hint("rebalance", "list_no"))
    # Each window partition has at most one row per snapshot.
    first_list_no = F.min("list_no").over(Window.partitionBy("endpoint_id"))
    return table.read().withColumn("first_list_no", first_list_no)


def _natural_key() -> Column:
    """Wrap the natural key columns in a struct to form a null-safe join key."""
    return F.struct(*_NATURAL_KEY_COLUMNS).alias("identity")


def _number_duplicates(snapshots: DataFrame) -> DataFrame:
    """Assign ``copy_no`` by exploding duplicate counts in slices, avoiding skew from hot keys."""
    one = F.lit(1).cast("long")
    slice_size = F.lit(get_rows_per_slice(snapshots.sparkSession))
    return (
        snapshots.groupBy("list_no", "hostname", "port")
        .count()
        .withColumn("first", F.explode(F.sequence(one, "count", slice_size)))
        .repartition("list_no", "hostname", "port", "first")
        .withColumn("last", F.least("count", F.col("first") + slice_size - 1))
        .withColumn("copy_no", F.explode(F.sequence("first", "last")))
        .select("list_no", *_NATURAL_KEY_COLUMNS)
    )
