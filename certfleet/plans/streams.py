"""Streaming jobs that process a stored table in micro-batches until they have caught up.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and processes the files
added to the table since the last run.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators.probing import RecordedNetwork
from certfleet.plans.defaults import AS_OF
from certfleet.sources import schemas
from certfleet.sources.fleet import Fleet
from certfleet.sources.workspace import new_scratch_path
from certfleet.streaming.backfill import backfill
from certfleet.streaming.failures import (
    FailureBurstStream,
    FailureWindowStream,
    MissingRetryStream,
)
from certfleet.streaming.job import StreamJob
from certfleet.streaming.new_hosts import NewHostProbeStream
from certfleet.streaming.reminders import ExpiryReminderStream
from certfleet.streaming.verdicts import (
    StatusAlertStream,
    TeamSummaryStream,
    VerdictStream,
)


def stream_assess_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally update the verdict table as attempts arrive."""
    job = VerdictStream(spark, _resolve_output_dir(spark, output_dir), expiry_threshold)
    return _backfill_from_log(job, data_dir)


def stream_status_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise, update and clear alerts only when an endpoint's status changes."""
    job = StatusAlertStream(
        spark, _resolve_output_dir(spark, output_dir), expiry_threshold
    )
    return _backfill_from_log(job, data_dir)


def stream_team_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Update per-team counts as endpoints change status."""
    hosts = Fleet(spark, data_dir).hosts()
    job = TeamSummaryStream(
        spark, _resolve_output_dir(spark, output_dir), hosts, expiry_threshold
    )
    return _backfill_from_log(job, data_dir)


def stream_expiry_reminders(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Emit one reminder per certificate at each of 30, 14, 7 and 1 days before expiry."""
    return _backfill_from_log(
        ExpiryReminderStream(spark, _resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute failure rates by category over 30-minute windows sliding every 10 minutes."""
    return _backfill_from_log(
        FailureWindowStream(spark, _resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of three or more failures per host, using a five-minute session gap."""
    return _backfill_from_log(
        FailureBurstStream(spark, _resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_missing_retries(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Match each failed first attempt with the retry that should follow within a minute."""
    return _backfill_from_log(
        MissingRetryStream(spark, _resolve_output_dir(spark, output_dir)), data_dir
    )


def stream_probe_new_hosts(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Probe new or updated endpoints as host changes arrive, using the recorded network."""
    fleet = Fleet(spark, data_dir)
    network = RecordedNetwork(fleet.replies(), now)
    job = NewHostProbeStream(
        spark, _resolve_output_dir(spark, output_dir), network, expiry_threshold
    )
    return backfill(job, fleet.path("host_changes"), schemas.HOST_CHANGES)


def _resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "stream")


def _backfill_from_log(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, Fleet(job.spark, data_dir).path("probe_attempts"), schemas.PROBE_ATTEMPTS
    )
