"""Current verdict per endpoint, updated incrementally with each run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.operators.verdicts import CHECK_ORDER
from certfleet.sources.upsert_table import UpsertTable

_SCHEMA = """
    endpoint_id bigint, run_id bigint, observed_at timestamp, attempt_id bigint, hostname string,
    port int, cert_status string, issue_category string, valid_to string, error_message string,
    last_success_at timestamp
"""


class CurrentStatus:
    """Tracks each endpoint's latest check and the time of its latest success.

    Unlike the results table, which each run overwrites, this retains endpoints that a run skipped.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _SCHEMA, ["endpoint_id"])

    def read(self) -> DataFrame:
        """Return one row for every endpoint that has ever been checked."""
        return self._table.read().drop("attempt_id")

    def merge(self, checks: DataFrame) -> None:
        """Upsert the checks of complete runs. Idempotent and independent of run order."""
        existing = self._table.read()
        incoming = checks.withColumn(
            "last_success_at", F.when(F.col("is_valid"), F.col("observed_at"))
        ).select(*existing.columns, F.lit(True).alias("arrived"))

        check_columns = existing.drop("endpoint_id", "last_success_at").columns
        merged = (
            incoming.unionByName(existing, allowMissingColumns=True)
            .groupBy("endpoint_id")
            .agg(
                F.max_by(F.struct(*check_columns), F.struct(*CHECK_ORDER)).alias(
                    "latest"
                ),
                F.max("last_success_at").alias("last_success_at"),
                F.bool_or("arrived").alias("arrived"),
            )
        )
        self._table.upsert(
            merged.filter("arrived").select(
                "endpoint_id", "latest.*", "last_success_at"
            )
        )
