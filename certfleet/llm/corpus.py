"""Read corpus tables and apply keep/drop decisions to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet file or directory ``<table>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def null_to_empty(column: str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return F.coalesce(column, F.lit("")).alias(column)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(F.col("doc_id").cast("long"), null_to_empty("text"))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and drop rows with a null ``doc_id``."""
    return select_texts(docs).filter(F.col("doc_id").isNotNull())


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return documents marked ``kept`` in ``decisions``, with all columns and one row per id."""
    kept_ids = decisions.filter("kept").select("doc_id")
    return (
        docs.join(kept_ids, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .select(*docs.columns)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
