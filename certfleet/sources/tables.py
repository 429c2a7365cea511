"""Helpers for reading, overwriting and appending to tables."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from certfleet.sources.journal import Journal
from certfleet.sources.workspace import find_paths

# Formats with native support for transactional overwrites.
_TRANSACTIONAL_FORMATS = ("delta", "hudi", "iceberg")


def load_table(
    spark: SparkSession, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a table by catalog name, or by path if ``table`` contains a slash."""
    if "/" not in table:
        return spark.table(table)
    active_slot = Journal(spark, table).latest()
    return spark.read.load(
        f"{table}/{active_slot}" if active_slot else table, table_format
    )


def replace_table(
    rows: DataFrame, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Overwrite the data and schema of a table, by catalog name or path, and read it back."""
    writer = rows.write.format(table_format).mode("overwrite")
    writer = writer.options(overwriteSchema=True, header=True)
    if "/" in table:
        writer.save(table)
    else:
        writer.saveAsTable(table)
    return load_table(rows.sparkSession, table, table_format)


def swap_table(rows: DataFrame, table: str, table_format: str = "parquet") -> DataFrame:
    """Overwrite a table like ``replace_table``, but atomically for readers.

    Non-transactional formats use a blue-green swap: data is written to the inactive slot, which is
    then activated in one step, so a failed write leaves the table unchanged. For a path, the slots
    are subdirectories and ``load_table`` resolves the active one. In the catalog, the table name
    is a view over the active slot.
    """
    if table_format in _TRANSACTIONAL_FORMATS:
        return replace_table(rows, table, table_format)
    if "/" in table:
        journal = Journal(rows.sparkSession, table)
        target_slot = "side_b" if journal.latest() == "side_a" else "side_a"
        stored_df = replace_table(rows, f"{table}/{target_slot}", table_format)
        journal.add(target_slot)
        return stored_df
    return _swap_in_catalog(rows, table, table_format)


def _swap_in_catalog(rows: DataFrame, table: str, table_format: str) -> DataFrame:
    spark = rows.sparkSession
    target_slot = f"{table}_side_a"
    other_slot = f"{table}_side_b"
    exists = spark.catalog.tableExists(table)
    is_view = exists and spark.catalog.getTable(table).tableType == "VIEW"
    if is_view and spark.sql(f"SHOW CREATE TABLE {table}").first()[0].rstrip().endswith(
        "_side_a"
    ):
        target_slot, other_slot = other_slot, target_slot
    replace_table(rows, target_slot, table_format)
    if exists and not is_view:
        # Move the existing plain table to the other slot only after the new data is written.
        spark.sql(f"ALTER TABLE {table} RENAME TO {other_slot}")
    spark.sql(
        f"{'ALTER' if is_view else 'CREATE'} VIEW {table} AS SELECT * FROM {target_slot}"
    )
    return spark.table(table)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema."""
    return StructType.fromDDL(schema).names


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with an explicit schema and an optional partition column.

    Reads return an empty DataFrame until the first write.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_column: str | None = None

    def read(self) -> DataFrame:
        """Read the table, with columns in schema order."""
        return self._read_folder(self.path)

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without listing the others."""
        return self._read_folder(self.subfolder(value))

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self._writer(rows, "append").parquet(self.path)

    def unseen(
        self, rows: DataFrame, key: str, pruning_filter: Column | bool = True
    ) -> DataFrame:
        """Deduplicate rows by key and drop keys already stored, for an idempotent append.

        ``pruning_filter`` can limit the scan to stored rows that could match an incoming key.
        """
        existing_keys_df = self.read().filter(F.lit(pruning_filter)).select(key)
        return rows.dropDuplicates([key]).join(existing_keys_df, key, "left_anti")

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        writer = self._writer(rows, "overwrite")
        writer.option("partitionOverwriteMode", "static").parquet(self.path)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        writer = self._writer(rows, "overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)

    def replace_partition(self, value: object, rows: DataFrame) -> None:
        """Overwrite one partition. Unlike ``replace_partitions``, empty input clears it."""
        rows.drop(self.partition_column).write.parquet(
            self.subfolder(value), mode="overwrite"
        )

    def has_partition(self, value: object) -> bool:
        """Return whether the partition directory exists."""
        return bool(find_paths(self.spark, self.subfolder(value)))

    def subfolder(self, value: object) -> str:
        """Return the directory for a date or numeric partition value."""
        return f"{self.path}/{self.partition_column}={value}"

    def _read_folder(self, folder: str) -> DataFrame:
        if not find_paths(self.spark, folder):
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(folder).select(column_names(self.schema))

    def _writer(self, rows: DataFrame, mode: str) -> DataFrameWriter:
        writer = rows.select(column_names(self.schema)).write.mode(mode)
        return (
            writer.partitionBy(self.partition_column)
            if self.partition_column
            else writer
        )
