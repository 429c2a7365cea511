"""Streaming job that emits one expiry reminder per certificate and reminder stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.operators.inventory import CERTIFICATE_KEY
from certfleet.operators.verdicts import grade_attempts
from certfleet.sources.upsert_table import UpsertTable
from certfleet.streaming.job import OUTCOME_COLUMNS, StreamJob, batch_time

_REMINDERS_SCHEMA = """
    cert_issuer string, serial_number string, stage_days int, attempt_id bigint,
    observed_at timestamp, days_to_expiry int
"""
_REMINDER_KEY = (*CERTIFICATE_KEY, "stage_days")


class ExpiryReminderStream(StreamJob):
    """Track the earliest attempt with ``days_to_expiry <= stage_days`` per certificate and stage.

    State holds one row per reminder, regardless of how many endpoints serve the certificate. A
    reminder is written when it first becomes due, and is updated only if a late-arriving attempt
    was observed earlier.
    """

    input_columns = (*OUTCOME_COLUMNS, "issuer", "serial_number")
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, stages: Sequence[int] = (30, 14, 7, 1)
    ):
        super().__init__(spark, folder)
        self._stages = list(stages)
        self._reminders = UpsertTable(
            spark, f"{folder}/reminders", _REMINDERS_SCHEMA, _REMINDER_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        due_stages = F.filter(
            F.lit(self._stages), lambda stage: F.col("days_to_expiry") <= stage
        )
        observation = F.struct("observed_at", "attempt_id", "days_to_expiry", "batch")
        return (
            grade_attempts(stream.filter(F.col("serial_number").isNotNull()))
            .withColumn("stage_days", F.explode(due_stages))
            .withColumn("batch", batch_time())
            .groupBy(*_REMINDER_KEY)
            .agg(F.min(observation).alias("earliest"))
            .filter(F.col("earliest.batch") == batch_time())
            .select(*_REMINDER_KEY, "earliest.*")
        )

    def absorb(self, batch: DataFrame) -> None:
        self._reminders.upsert(batch)

    def result(self) -> DataFrame:
        return self._reminders.read()
