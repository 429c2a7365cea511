"""Streaming jobs that maintain verdicts, alerts and team summaries from probe attempts.

An attempt can arrive days late and still change a verdict, so a watermark could never safely evict
state. These jobs keep their state in tables instead, where old checks use storage but no memory.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.functions.counts import status_counts
from certfleet.functions.vocabulary import STATUS_COLUMNS
from certfleet.operators.history import status_alerts
from certfleet.operators.ownership import with_team
from certfleet.operators.skew import first_per_group
from certfleet.operators.verdicts import (
    CHECK_COLUMNS,
    CHECK_KEY,
    CHECK_ORDER,
    deciding_attempt_order,
    grade_attempts,
    get_latest_checks,
)
from certfleet.sources.pruning import build_range_filter
from certfleet.sources.tables import column_names
from certfleet.sources.upsert_table import UpsertTable
from certfleet.sources.workspace import materialize
from certfleet.streaming.job import OUTCOME_COLUMNS, StreamJob

_STATUSES_SCHEMA = """
    endpoint_id bigint, run_id bigint, attempt_id bigint, attempt int, observed_at timestamp,
    is_valid boolean, cert_status string
"""
_VERDICTS_SCHEMA = f"""
    {_STATUSES_SCHEMA}, hostname string, port int, cert_issuer string, cert_subject string,
    valid_from string, valid_to string, days_to_expiry int, issue_category string,
    error_message string, alert_type string
"""
_ALERTS_SCHEMA = """
    endpoint_id bigint, run_id bigint, observed_at timestamp, old_status string, new_status string,
    alert string
"""
_TAILS_SCHEMA = f"""
    endpoint_id bigint, checks array<struct<{_STATUSES_SCHEMA}>>, settled_run bigint,
    settled_order struct<observed_at: timestamp, attempt_id: bigint>
"""
_LATEST_STATUS_SCHEMA = "bucket int, endpoint_id bigint, team string, observed_at timestamp, cert_status string"
_SUMMARY_SCHEMA = """
    team string, valid bigint, expiring_soon bigint, expired bigint, invalid bigint,
    updated_at timestamp
"""

_TAIL_LENGTH = 4
_SUMMARY_BUCKETS = 4096


class _CheckStream(StreamJob):
    """Base job that stores the deciding attempt for each check, regardless of arrival order."""

    input_columns = OUTCOME_COLUMNS
    check_schema = _STATUSES_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._expiry_threshold = expiry_threshold
        self._checks = UpsertTable(
            spark,
            f"{folder}/checks",
            self.check_schema,
            CHECK_KEY,
            deciding_attempt_order(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return grade_attempts(stream, self._expiry_threshold)

    def _store_checks(self, graded_attempts: DataFrame) -> DataFrame:
        """Upsert the batch's top-ranked attempt for each check and return those attempts."""
        return self._checks.upsert(
            first_per_group(graded_attempts, CHECK_KEY, deciding_attempt_order())
        )


class VerdictStream(_CheckStream):
    """Maintain each check's verdict, updating it when a new attempt becomes the deciding one."""

    input_columns = (*OUTCOME_COLUMNS, "port", "issuer", "subject")
    check_schema = _VERDICTS_SCHEMA

    def absorb(self, batch: DataFrame) -> None:
        self._store_checks(batch)

    def result(self) -> DataFrame:
        return self._checks.read().select(*CHECK_COLUMNS)


class _TimelineSegments(NamedTuple):
    """The checks a batch may have affected, and the sources of the previously stored ones.

    Attributes:
        checks: One timeline segment per endpoint, starting at a ``settled`` check or at the
            endpoint's first check.
        from_tails: The checks read from the tails table.
        late_ranges: A range filter that covers every endpoint whose full history was read.
    """

    checks: DataFrame
    from_tails: DataFrame
    late_ranges: Column


class _TimelineStream(_CheckStream):
    """Base job that loads the segment of each endpoint's timeline that a batch may have affected.

    Each endpoint's most recent checks (its tail) are stored in a separate table. The oldest check
    in a full tail and all earlier checks are considered settled. Attempts newer than the settled
    checks need only the tail, so the cost does not grow with the history. An endpoint's full
    history is read only when a late attempt falls at or before a settled check.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ):
        super().__init__(spark, folder, expiry_threshold)
        self._tails = UpsertTable(
            spark, f"{folder}/tails", _TAILS_SCHEMA, ["endpoint_id"]
        )

    def _stretches(self, batch_checks: DataFrame) -> _TimelineSegments:
        tails = self._stored_tails(batch_checks)
        settled_run = F.col("settled_run")
        settled_order = F.col("settled_order")
        tail_checks = tails.filter(~F.col("late")).select(
            F.inline("checks"), settled_run, settled_order
        )
        late_endpoints = tails.filter("late").select("endpoint_id")
        late_ranges = build_range_filter(late_endpoints)
        full_history = self._checks.read(late_endpoints, late_ranges)
        combined = tail_checks.unionByName(
            batch_checks.unionByName(full_history), allowMissingColumns=True
        )
        # Each check appears at most twice, so one shuffle by endpoint serves both deduplication
        # by check key and the per-endpoint operations.
        checks = first_per_group(
            combined.repartition("endpoint_id"), CHECK_KEY, deciding_attempt_order()
        )
        return _TimelineSegments(
            checks.withColumn("settled", _is_settled()), tail_checks, late_ranges
        )

    def _stored_tails(self, batch_checks: DataFrame) -> DataFrame:
        """Read the batch's endpoint tails, flagged ``late`` where it overlaps settled checks."""
        if not self._tails.exists():
            return self._tails.read().withColumn("late", F.lit(False))
        lower_bounds = batch_checks.groupBy("endpoint_id").agg(
            F.min("run_id").alias("run"), F.min(F.struct(*CHECK_ORDER)).alias("order")
        )
        lower_bounds = materialize(lower_bounds, "reach")
        settled_run = F.col("settled_run")
        settled_order = F.col("settled_order")
        is_late = (F.col("run") <= settled_run) | (F.col("order") <= settled_order)
        tails = self._tails.read(lower_bounds.select("endpoint_id")).join(
            lower_bounds, "endpoint_id"
        )
        return materialize(tails.withColumn("late", is_late.eqNullSafe(True)), "tails")


class StatusAlertStream(_TimelineStream):
    """Emit an alert for each status change. Late attempts update or retract earlier alerts."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ):
        super().__init__(spark, folder, expiry_threshold)
        self._alerts = UpsertTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, ["run_id", "endpoint_id"]
        )

    def absorb(self, batch: DataFrame) -> None:
        checks, tail_checks, late_ranges = self._stretches(self._store_checks(batch))
        segments = materialize(checks, "stretches")
        # Only previously stored checks can have an alert to update, so prune using the tails.
        unsettled_keys = tail_checks.filter(~_is_settled()).select(
            "run_id", "endpoint_id"
        )
        self.follow(segments, build_range_filter(unsettled_keys.dropna()) | late_ranges)
        self._tails.upsert(_tails_of(segments))

    def follow(self, segments: DataFrame, range_filter: Column) -> None:
        """Update alerts for unsettled checks. ``range_filter`` must cover their stored alerts."""
        key_columns = ["run_id", "endpoint_id"]
        is_unsettled = ~F.col("settled")
        self._alerts.revise(
            before=self._alerts.read(
                segments.filter(is_unsettled).select(key_columns), range_filter
            ),
            after=status_alerts(segments, "settled")
            .filter(is_unsettled)
            .dropna(subset=key_columns),
        )

    def result(self) -> DataFrame:
        return self._alerts.read()


class TeamSummaryStream(_TimelineStream):
    """Count each team's endpoints by the status of their latest check.

    Counts are stored per hash bucket of endpoints, and a batch recomputes only affected buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hosts: DataFrame,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ):
        super().__init__(spark, folder, expiry_threshold)
        self._hosts = hosts
        self._latest = UpsertTable(
            spark, f"{folder}/latest", _LATEST_STATUS_SCHEMA, ["bucket", "endpoint_id"]
        )
        self._counts = UpsertTable(
            spark,
            f"{folder}/counts",
            f"bucket int, {_SUMMARY_SCHEMA}",
            ["bucket", "team"],
        )
        self._summary = UpsertTable(
            spark, f"{folder}/summary", _SUMMARY_SCHEMA, ["team"]
        )

    def absorb(self, batch: DataFrame) -> None:
        # The tail contains the endpoint's latest check, so the full segment need not be stored.
        tails = self._tails.upsert(
            _tails_of(self._stretches(self._store_checks(batch)).checks)
        )
        self.follow(tails.select(F.inline("checks")))

    def follow(self, segments: DataFrame) -> None:
        """Count each endpoint by the latest check in its segment and refresh the summary."""
        owners = self._hosts.filter(build_range_filter(segments.select("endpoint_id")))
        bucket = F.pmod(F.hash("endpoint_id"), F.lit(_SUMMARY_BUCKETS))
        latest_checks = with_team(get_latest_checks(segments), owners).withColumn(
            "bucket", bucket
        )
        affected_buckets = (
            self._latest.upsert(latest_checks).select("bucket").distinct().collect()
        )
        if not affected_buckets:
            return

        # Use a SQL string because ``isin`` makes a JVM call for each value.
        bucket_filter = (
            f"bucket IN ({', '.join(str(row.bucket) for row in affected_buckets)})"
        )
        updated_counts = (
            self._latest.read()
            .filter(bucket_filter)
            .groupBy("bucket", "team")
            .agg(*status_counts(), F.max("observed_at").alias("updated_at"))
        )
        self._counts.revise(
            before=self._counts.read().filter(bucket_filter), after=updated_counts
        )
        totals = [F.sum(name).alias(name) for name in STATUS_COLUMNS.values()]
        counts_by_team = self._counts.read().groupBy("team")
        summary = counts_by_team.agg(*totals, F.max("updated_at").alias("updated_at"))
        self._summary.revise(before=self._summary.read(), after=summary)

    def result(self) -> DataFrame:
        return self._summary.read()


def _is_settled() -> Column:
    return F.col("attempt_id").eqNullSafe(F.col("settled_order.attempt_id"))


def _tails_of(segments: DataFrame) -> DataFrame:
    """Return each endpoint's most recent checks and its maximum settled run ID and check order."""
    latest_first = Window.partitionBy("endpoint_id").orderBy(*map(F.desc, CHECK_ORDER))
    recency_rank = F.col("age")
    check = F.struct(*column_names(_STATUSES_SCHEMA))
    settled_run = F.greatest("run_id", "settled_run")
    return (
        segments.withColumn("age", F.row_number().over(latest_first))
        .groupBy("endpoint_id")
        .agg(
            F.collect_list(F.when(recency_rank <= _TAIL_LENGTH, check)).alias("checks"),
            F.max(F.when(recency_rank >= _TAIL_LENGTH, settled_run)).alias(
                "settled_run"
            ),
            F.max(F.when(recency_rank >= _TAIL_LENGTH, F.struct(*CHECK_ORDER))).alias(
                "settled_order"
            ),
        )
    )
