"""Archive old attempts from the log without changing any endpoint's status or status history."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.functions.times import timestamp_lit
from certfleet.operators.history import VERDICT_STATE_COLUMNS, is_period_start
from certfleet.operators.skew import (
    first_per_group,
    join_in_tasks,
    skew_join_with_counts,
    estimate_task_count,
)
from certfleet.operators.verdicts import CHECK_KEY, assess, endpoint_timeline_window
from certfleet.sources import schemas
from certfleet.sources.journal import Journal
from certfleet.sources.tables import (
    ParquetTable,
    load_table,
    create_empty_df,
    swap_table,
)
from certfleet.sources.workspace import (
    materialize,
    materialize_with_metrics,
    materialize_partitioned,
    tidy_workspace,
)

ARCHIVED = "archived"


def classify_retention(
    attempts: DataFrame,
    cutoff: datetime,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    row_count: int | None = None,
) -> DataFrame:
    """Return each check's ``rows``, ``old_rows`` and ``outcome`` (retention reason or ``archived``).

    A check is retained if it is ``recent`` (has an attempt at or after the cutoff), or if it is its
    endpoint's ``latest``, its ``last_success``, or a ``period_start`` of its status history.
    Pass the attempts' ``row_count``, or an upper bound, to size the tasks without running a count.
    """
    timeline_window = endpoint_timeline_window()
    full_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_success = F.last(F.when(F.col("is_valid"), F.col("run_id")), True).over(
        full_window
    )
    history_outcome = (
        F.when(F.lead("run_id").over(timeline_window).isNull(), "latest")
        .when(F.col("run_id") == last_success, "last_success")
        .when(is_period_start(VERDICT_STATE_COLUMNS), "period_start")
        .otherwise(ARCHIVED)
    )
    attempt_counts = attempts.groupBy(*CHECK_KEY).agg(
        F.count("*").alias("rows"), F.count_if(~_is_recent(cutoff)).alias("old_rows")
    )
    outcome = F.when(F.col("old_rows") < F.col("rows"), "recent").otherwise(
        history_outcome
    )
    return (
        assess(attempts, expiry_threshold)
        .join(attempt_counts, list(CHECK_KEY))
        .repartition(
            estimate_task_count(attempts.sparkSession, row_count or attempts.count()),
            "endpoint_id",
        )
        .select(*CHECK_KEY, "rows", "old_rows", outcome.alias("outcome"))
    )


class ArchivingLog:
    """An attempt log under ``log/`` whose old checks move to ``archive/`` with all their attempts.

    Attempts are appended to the archive first, then the log is swapped atomically. A failure in
    between leaves some attempts in both tables, and the next call completes the move.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._log_path = spark, f"{path}/log"
        self.archive = ParquetTable(spark, f"{path}/archive", schemas.PROBE_ATTEMPTS)

    def log(self) -> DataFrame:
        """Return the attempts that have not been archived."""
        if Journal(self._spark, self._log_path).latest() is None:
            return create_empty_df(self._spark, schemas.PROBE_ATTEMPTS)
        return load_table(self._spark, self._log_path)

    def take_in(self, attempts: DataFrame) -> int:
        """Deduplicate and append the attempts that are not already in the log or the archive.

        Rows are stored in endpoint order so that repeated certificates compress well.
        Returns an upper bound on the log's resulting row count.
        """
        log = self.log()
        new_attempts = _exclude_stored_attempts(
            attempts, log.unionByName(self.archive.read())
        )
        existing_count = log.count()
        if new_count := new_attempts.count():
            # Range partitioning avoids skew from checks with many attempts and co-locates duplicates.
            dedup_keys = [*CHECK_KEY, "attempt_id"]
            partitioned = new_attempts.repartitionByRange(
                estimate_task_count(self._spark, new_count), *dedup_keys
            )
            deduplicated = first_per_group(partitioned, dedup_keys, ["logged_at"])
            swap_table(log.unionByName(deduplicated), self._log_path)
        return existing_count + new_count

    def retire(
        self,
        cutoff: datetime,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
        row_count: int | None = None,
    ) -> DataFrame:
        """Archive eligible checks and return each check's attempt counts in both tables.

        Choose a cutoff older than any late-arriving attempts: one that arrives after its check was
        archived is evaluated in isolation. Passing ``row_count`` from ``take_in`` avoids a scan.
        """
        log = self.log()
        outcomes = classify_retention(log, cutoff, expiry_threshold, row_count)
        outcomes = materialize(outcomes.drop("rows"), "fates")
        self._move(log, outcomes, cutoff)

        retained = self.log().select(*CHECK_KEY, F.lit(True).alias("kept"))
        counts = (
            retained.union(self.archive.read().select(*CHECK_KEY, F.lit(False)))
            .groupBy(*CHECK_KEY)
            .agg(
                F.count_if("kept").alias("kept_attempts"),
                F.count_if(~F.col("kept")).alias("archived_attempts"),
            )
        )
        # Force a sort-merge join: outcomes compress so well that Spark would broadcast millions.
        return (
            counts.join(outcomes.hint("merge"), list(CHECK_KEY), "left")
            .fillna({"outcome": ARCHIVED})
            .select(
                "run_id", "endpoint_id", "outcome", "kept_attempts", "archived_attempts"
            )
        )

    def _move(self, log: DataFrame, outcomes: DataFrame, cutoff: datetime) -> None:
        """Move the attempts of checks marked ``archived`` from the log to the archive.

        Attempts at or after the cutoff are always retained, so only older ones are shuffled, once.
        Joining by endpoint instead of by check keeps an endpoint's repeated certificates co-located.
        """
        is_recent = _is_recent(cutoff)
        old_attempts = log.filter(~is_recent)
        old_checks = outcomes.filter(F.col("old_rows") > 0)
        endpoints = old_checks.groupBy("endpoint_id").agg(
            F.sum("old_rows").alias("rows"),
            F.collect_list(F.when(F.col("outcome") == ARCHIVED, F.col("run_id"))).alias(
                "leaving"
            ),
        )
        should_archive = F.array_contains("leaving", F.col("run_id")).alias("leaves")
        with tidy_workspace(self._spark):
            endpoints, metrics = materialize_with_metrics(
                endpoints,
                "leaving-runs",
                old=F.sum("rows"),
                leaving=F.sum(F.size("leaving")),
            )
            if not metrics["leaving"]:
                return
            tasks = estimate_task_count(self._spark, metrics["old"])
            joined = skew_join_with_counts(
                old_attempts, endpoints, ["endpoint_id"], "rows", "inner", tasks
            )
            flagged = joined.select(*log.columns, should_archive)
            flagged = materialize_partitioned(flagged, "old-attempts", "leaves")
            self.archive.append(
                _exclude_stored_attempts(flagged.filter("leaves"), self.archive.read())
            )
            retained = flagged.filter(~F.col("leaves")).drop("leaves")
            swap_table(log.filter(is_recent).unionByName(retained), self._log_path)


def _is_recent(cutoff: datetime) -> Column:
    return (F.col("observed_at") >= timestamp_lit(cutoff)).eqNullSafe(True)


def _exclude_stored_attempts(attempts: DataFrame, stored: DataFrame) -> DataFrame:
    """Anti-join against ``stored`` on ``attempt_id``, skipping the shuffle if it is empty."""
    stored_count = stored.count()
    if not stored_count:
        return attempts
    tasks = estimate_task_count(
        attempts.sparkSession, max(attempts.count(), stored_count)
    )
    return join_in_tasks(
        attempts, stored.select("attempt_id"), ["attempt_id"], "left_anti", tasks
    )
