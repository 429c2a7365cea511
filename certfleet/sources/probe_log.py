"""Persistent log of probe runs and their connection attempts."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.sources import schemas
from certfleet.sources.fleet import Fleet
from certfleet.sources.journal import Journal
from certfleet.sources.tables import ParquetTable

# Allocate IDs above this offset to avoid collisions with other writers, whose IDs start at zero.
_MIN_ID = 1 << 48


class ProbeLog:
    """A fleet's ``probe_runs`` and ``probe_attempts`` tables. Supports one writer at a time.

    Probing has side effects, so attempts are persisted here before any downstream step reads them.
    Both tables are partitioned by run. A journal tracks the ``attempt_id`` high-water mark, so a
    run only needs to read its own partition.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        table_path = Fleet(spark, data_dir).path
        self._spark = spark
        self._id_journal = Journal(spark, f"{data_dir}/attempt_ids")
        self._runs = ParquetTable(
            spark, table_path("probe_runs"), schemas.PROBE_RUNS, "run_id"
        )
        self._attempts = ParquetTable(
            spark, table_path("probe_attempts"), schemas.PROBE_ATTEMPTS, "run_id"
        )

    def runs(self) -> DataFrame:
        """Read all logged runs."""
        return self._runs.read()

    def attempts(self, run_id: int | None = None) -> DataFrame:
        """Read the logged attempts, optionally for a single run."""
        return (
            self._attempts.read()
            if run_id is None
            else self._attempts.read_partition(run_id)
        )

    def mark_run(
        self, run_id: int, started_at: Column, settings_json: str, finished: bool
    ) -> None:
        """Record a run as in progress, or as finished at the current time."""
        run_df = self._spark.range(1, numPartitions=1).select(
            started_at.alias("started_at"),
            F.when(F.lit(finished), F.current_timestamp()).alias("finished_at"),
            F.lit(settings_json).alias("settings_json"),
        )
        self._runs.replace_partition(run_id, run_df)

    def highest_id(self) -> int:
        """Return the high-water mark, an upper bound on every logged ``attempt_id``.

        The value comes from the journal. After an interrupted write, the journal also identifies
        the one run that may have higher IDs. A full scan is needed only if there is no journal yet.
        """
        entry = self._id_journal.latest()
        if entry is None:
            return _get_max_attempt_id(self.attempts(), _MIN_ID)
        max_id, _, pending_run_id = entry.partition("_writing_")
        if pending_run_id:
            return _get_max_attempt_id(self.attempts(int(pending_run_id)), int(max_id))
        return int(max_id)

    def adopt(self, attempts_df: DataFrame, run_id: int) -> None:
        """Import a run's externally logged attempts, skipping those already in this log."""
        incoming_df = attempts_df.filter(F.col("run_id") == run_id).distinct()
        new_df = incoming_df.join(self.attempts(run_id), "attempt_id", "left_anti")
        self._append(new_df, run_id, self.highest_id())

    def record(self, waves: Iterable[DataFrame], run_id: int) -> DataFrame:
        """Execute and persist each wave of probes in order, then read back the new attempts."""
        initial_max_id = max_id = self.highest_id()
        for probes_df in waves:
            log_columns = {
                "attempt_id": F.monotonically_increasing_id() + (max_id + 1),
                "run_id": F.lit(run_id).cast("long"),
                "logged_at": F.greatest(F.current_timestamp(), "observed_at"),
            }
            max_id = self._append(probes_df.withColumns(log_columns), run_id, max_id)
        return self.attempts(run_id).filter(F.col("attempt_id") > initial_max_id)

    def _append(self, attempts_df: DataFrame, run_id: int, max_id: int) -> int:
        self._id_journal.add(f"{max_id}_writing_{run_id}")
        self._attempts.append(attempts_df)
        max_id = _get_max_attempt_id(self.attempts(run_id), max_id)
        self._id_journal.add(str(max_id))
        return max_id


def _get_max_attempt_id(attempts_df: DataFrame, lower_bound: int) -> int:
    return attempts_df.agg(F.greatest(F.max("attempt_id"), F.lit(lower_bound))).first()[
        0
    ]
