"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from certfleet.sources.workspace import tidy_workspace

# Log columns required to classify an attempt, excluding the certificate's name fields.
OUTCOME_COLUMNS = (
    "attempt_id",
    "run_id",
    "endpoint_id",
    "hostname",
    "attempt",
    "observed_at",
    "not_before",
    "not_after",
    "error",
)


def batch_time() -> Column:
    """Return the micro-batch timestamp in a streaming plan. It stays the same on replay."""
    return F.current_timestamp()


class StreamJob(ABC):
    """A streaming query that stores its tables and checkpoint in one directory.

    A job restarted on the same directory resumes from its checkpoint. Spark may then replay the
    last micro-batch, so every job must process batches idempotently. The result is independent of
    arrival order, batch boundaries and redelivered rows.
    """

    input_columns: ClassVar[tuple[str, ...]]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``.

        Without an interval, the query processes all available data and stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Merge one micro-batch of the prepared stream into the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's result table."""

    def _take_batch(self, batch_df: DataFrame, _batch_id: int) -> None:
        with tidy_workspace(self.spark):
            self.absorb(batch_df)
