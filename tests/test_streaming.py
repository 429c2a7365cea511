"""Tests for streaming jobs with late data, duplicate deliveries, restarts and crashes."""

from collections.abc import Callable
from pathlib import Path
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from certfleet.sources import schemas
from certfleet.streaming import failures
from certfleet.streaming import verdicts as verdict_streams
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
from tests.support.networks import SpyNetwork
from tests.support.rows import (
    DAY,
    MICROSECOND,
    MINUTE,
    NOW,
    TIMEOUT_ERROR,
    create_arrow_table,
    make_attempt,
    create_attempts_df,
    make_certificate,
    make_attempt_history,
    create_hosts_df,
    make_reply,
    collect_sorted_rows,
)


class FileStreamHarness:
    """Write rows to a file source, restarting the job from the same directory for each batch."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: Path,
        job: Callable[..., StreamJob],
        schema: str = schemas.PROBE_ATTEMPTS,
        **job_options: object,
    ):
        self._files = base_dir / "inbox"
        self._files.mkdir()
        self._schema = schema
        self._stream = spark.readStream.schema(schema).parquet(str(self._files))
        self._new_job = lambda: job(spark, str(base_dir / "job"), **job_options)

    def deliver(self, *rows: dict | tuple) -> DataFrame:
        self._write(rows)
        return self._new_job().catch_up(self._stream)

    def deliver_with_crash(self, *rows: dict | tuple) -> DataFrame:
        """Crash the job between processing the batch and committing it, then restart the job."""
        self._write(rows)
        failing_job = self._new_job()
        process_batch = failing_job.absorb

        def process_batch_and_fail(batch_df: DataFrame) -> None:
            process_batch(batch_df)
            raise RuntimeError("made-up crash")

        failing_job.absorb = process_batch_and_fail
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            failing_job.catch_up(self._stream)
        return self._new_job().catch_up(self._stream)

    def _write(self, rows) -> None:
        file_index = len(list(self._files.iterdir()))
        pq.write_table(
            create_arrow_table(self._schema, rows),
            self._files / f"{file_index}.parquet",
        )


def make_failed_attempt(attempt_id: int, minutes: int = 0, **overrides: object) -> dict:
    return make_attempt(
        attempt_id, error=TIMEOUT_ERROR, observed_at=NOW + minutes * MINUTE, **overrides
    )


def spy_on_operator(
    monkeypatch: pytest.MonkeyPatch, module: ModuleType, operator_name: str
) -> list[int]:
    """Patch an operator and return a list that records the attempt IDs passed to it."""
    attempt_ids = []
    original = getattr(module, operator_name)

    def record_and_call(df: DataFrame, *args: object) -> DataFrame:
        attempt_ids.extend(
            attempt_id for (attempt_id,) in collect_sorted_rows(df, "attempt_id")
        )
        return original(df, *args)

    monkeypatch.setattr(module, operator_name, record_and_call)
    return attempt_ids


def test_late_attempt_updates_verdict_only_if_it_takes_precedence(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, VerdictStream)
    verdicts_df = harness.deliver(
        make_failed_attempt(1), make_attempt(4, endpoint_id=2, attempt=2)
    )
    assert collect_sorted_rows(verdicts_df, "endpoint_id", "cert_status") == [
        (1, "invalid"),
        (2, "valid"),
    ]

    verdicts_df = harness.deliver_with_crash(
        make_failed_attempt(1),
        make_attempt(2, attempt=2),
        make_failed_attempt(3, endpoint_id=2),
    )
    assert collect_sorted_rows(verdicts_df, "endpoint_id", "cert_status") == [
        (1, "valid"),
        (2, "valid"),
    ]


def test_late_attempts_retract_and_correct_alerts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, StatusAlertStream)
    alerts_df = harness.deliver(
        *make_attempt_history([{}, TIMEOUT_ERROR, TIMEOUT_ERROR, {}]),
        make_failed_attempt(7, endpoint_id=2),
    )
    columns = ("endpoint_id", "run_id", "alert")
    assert collect_sorted_rows(alerts_df, *columns) == [
        (1, 1, "raised"),
        (1, 3, "cleared"),
        (2, 1, "raised"),
    ]

    alerts_df = harness.deliver_with_crash(
        make_attempt(9, run_id=1, attempt=2, observed_at=NOW + DAY)
    )
    assert collect_sorted_rows(alerts_df, *columns) == [
        (1, 2, "raised"),
        (1, 3, "cleared"),
        (2, 1, "raised"),
    ]


def test_team_counts_update_when_latest_check_reverts_to_earlier_run(spark, tmp_path):
    hosts_df = create_hosts_df(spark, [{"endpoint_id": 1, "team": " Web"}])
    harness = FileStreamHarness(spark, tmp_path, TeamSummaryStream, hosts=hosts_df)
    expiring_attempt = make_attempt(1, run_id=1, **make_certificate(ends=NOW + DAY))
    summary_df = harness.deliver(
        expiring_attempt, make_failed_attempt(3, minutes=5, run_id=2, attempt=2)
    )
    assert collect_sorted_rows(summary_df) == [("web", 0, 0, 0, 1, NOW + 5 * MINUTE)]

    summary_df = harness.deliver_with_crash(
        make_attempt(2, run_id=2, observed_at=NOW - MINUTE)
    )
    assert collect_sorted_rows(summary_df) == [("web", 0, 1, 0, 0, NOW)]


def test_reminder_is_written_once_and_updated_only_by_earlier_attempt(spark, tmp_path):
    def make_expiring_attempt(attempt_id: int, days_until_expiry: int) -> dict:
        return make_attempt(
            attempt_id,
            observed_at=NOW - days_until_expiry * DAY,
            **make_certificate(ends=NOW),
        )

    harness = FileStreamHarness(spark, tmp_path, ExpiryReminderStream)
    harness.deliver(make_expiring_attempt(1, 31), make_expiring_attempt(3, 14))
    reminders_df = harness.deliver(
        make_expiring_attempt(3, 14), make_expiring_attempt(4, 8)
    )
    assert collect_sorted_rows(reminders_df, "stage_days", "attempt_id") == [
        (14, 3),
        (30, 3),
    ]
    assert spark.read.parquet(f"{tmp_path}/job/reminders/*").count() == 2

    reminders_df = harness.deliver_with_crash(
        make_expiring_attempt(2, 30), make_expiring_attempt(5, -1)
    )
    assert collect_sorted_rows(reminders_df, "stage_days", "attempt_id") == [
        (1, 5),
        (7, 5),
        (14, 3),
        (30, 2),
    ]


def test_attempt_is_counted_once_per_window_regardless_of_lateness(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, FailureWindowStream)
    harness.deliver(
        make_failed_attempt(1),
        make_failed_attempt(1),
        make_attempt(9, observed_at=NOW + 300 * DAY),
    )

    windows_df = harness.deliver_with_crash(
        make_failed_attempt(1), make_attempt(2, observed_at=NOW + 10 * MINUTE)
    )

    assert collect_sorted_rows(
        windows_df, "window_start", "attempts", "network_errors", "failure_rate"
    )[:4] == [
        (NOW - 20 * MINUTE, 1, 1, 1.0),
        (NOW - 10 * MINUTE, 2, 1, 0.5),
        (NOW, 2, 1, 0.5),
        (NOW + 10 * MINUTE, 1, 0, 0.0),
    ]


def test_late_attempt_recomputes_only_affected_windows_without_state_store(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, FailureWindowStream, slide=30 * MINUTE)
    harness.deliver(
        *(make_attempt(days, observed_at=NOW - days * DAY) for days in (0, 6, 8))
    )

    windows_df = harness.deliver(make_attempt(9, observed_at=NOW - 8 * DAY))

    expected = [(NOW - 8 * DAY, 2), (NOW - 6 * DAY, 1), (NOW, 1)]
    assert collect_sorted_rows(windows_df, "window_start", "attempts") == expected
    last_upsert_df = spark.read.parquet(str(max(tmp_path.glob("job/counts/*"))))
    assert collect_sorted_rows(last_upsert_df, "attempts") == [(2,)]
    assert not list(tmp_path.glob("job/progress/state"))


def test_late_failure_recomputes_only_nearby_bursts_for_same_host(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, FailureBurstStream)
    harness.deliver(
        make_failed_attempt(1),
        make_failed_attempt(2, minutes=4),
        make_failed_attempt(3, minutes=600),
        make_failed_attempt(4, hostname="b"),
    )
    processed_ids = spy_on_operator(monkeypatch, failures, "failure_bursts")

    actual = collect_sorted_rows(
        harness.deliver(make_failed_attempt(5, minutes=8)), "hostname", "failures"
    )
    assert actual == [("a.example", 3)]
    assert processed_ids == [1, 2, 5]


def test_late_retry_rematches_only_affected_check(spark, tmp_path, monkeypatch):
    harness = FileStreamHarness(spark, tmp_path, MissingRetryStream)
    harness.deliver(
        make_failed_attempt(1),
        make_failed_attempt(2, endpoint_id=2),
        make_failed_attempt(3, minutes=600, run_id=2),
    )
    processed_ids = spy_on_operator(monkeypatch, failures, "match_retries")

    assert (
        harness.deliver(make_attempt(4, attempt=2))
        .filter("outcome = 'missing'")
        .count()
        == 2
    )
    assert processed_ids == [1, 4]


def test_alerts_read_full_endpoint_history_only_for_very_late_attempts(
    spark, tmp_path, monkeypatch
):
    harness = FileStreamHarness(spark, tmp_path, StatusAlertStream)
    *earlier_attempts, latest_attempt = make_attempt_history(
        [{}] + [TIMEOUT_ERROR] * 7 + [{}]
    )
    harness.deliver(*earlier_attempts, *make_attempt_history([{}] * 8, endpoint_id=2))
    processed_ids = spy_on_operator(monkeypatch, verdict_streams, "status_alerts")

    assert collect_sorted_rows(harness.deliver(latest_attempt), "run_id", "alert") == [
        (1, "raised"),
        (8, "cleared"),
    ]
    assert processed_ids == list(range(1004, 1009))

    processed_ids.clear()
    late_retry = make_attempt(5000, run_id=1, attempt=2, observed_at=NOW + 6.5 * DAY)
    expected = [(1, "cleared"), (2, "raised"), (7, "raised"), (8, "cleared")]
    assert (
        collect_sorted_rows(harness.deliver(late_retry), "run_id", "alert") == expected
    )
    assert processed_ids == [1000, *range(1002, 1009), 5000]


def test_late_failure_merges_two_bursts(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, FailureBurstStream)
    other_host_failures = [
        make_failed_attempt(50 + n, minutes=n, hostname="b.example")
        for n in (-4, -1, 1)
    ]
    bursts_df = harness.deliver(
        *(make_failed_attempt(n, minutes=n) for n in (0, 2, 7, 17, 18, 19)),
        *other_host_failures,
    )
    assert collect_sorted_rows(bursts_df, "failures") == [(3,)] * 3

    late_failure = make_failed_attempt(
        12, minutes=12, hostname="A.example", endpoint_id=2
    )
    assert collect_sorted_rows(
        harness.deliver_with_crash(late_failure, make_failed_attempt(18, minutes=18))
    ) == [
        ("a.example", NOW, NOW + 19 * MINUTE, 7, 2),
        ("b.example", NOW - 4 * MINUTE, NOW + MINUTE, 3, 1),
    ]


def test_retry_is_matched_regardless_of_arrival_order(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, MissingRetryStream)
    columns = ("attempt_id", "retry_attempt_id", "outcome")
    retries_df = harness.deliver(
        make_failed_attempt(1),
        make_failed_attempt(4, endpoint_id=2, attempt=2),
        make_failed_attempt(5, endpoint_id=3),
    )
    assert collect_sorted_rows(retries_df, *columns) == [
        (1, None, "missing"),
        (5, None, "missing"),
    ]

    retries_df = harness.deliver_with_crash(
        make_attempt(2, attempt=2, observed_at=NOW + MINUTE),
        make_failed_attempt(3, endpoint_id=2),
        make_attempt(
            6, endpoint_id=3, attempt=2, observed_at=NOW + MINUTE + MICROSECOND
        ),
    )
    assert collect_sorted_rows(retries_df, *columns) == [
        (1, 2, "recovered"),
        (3, 4, "failed_again"),
        (5, None, "missing"),
    ]


def test_host_change_with_stored_verdict_is_not_probed_again(spark, tmp_path):
    network = SpyNetwork(spark, [make_reply("new.example")])
    harness = FileStreamHarness(
        spark, tmp_path, NewHostProbeStream, schemas.HOST_CHANGES, network=network
    )
    typo_change = (1, 7, "upsert", "nwe.example", 443)
    corrected_change = (2, 7, " UPSERT", "new.example", 443)
    harness.deliver(typo_change, typo_change, (3, 8, "delete", "old.example", 443))

    verdicts_df = harness.deliver_with_crash(typo_change, corrected_change)

    assert collect_sorted_rows(
        verdicts_df, "change_id", "endpoint_id", "cert_status"
    ) == [
        (1, 7, "invalid"),
        (2, 7, "valid"),
    ]
    assert network.probed == ["nwe.example", "new.example"]


def test_processing_time_trigger_keeps_processing_new_files(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    create_attempts_df(spark, [make_failed_attempt(1)]).write.parquet(input_dir)
    job = VerdictStream(spark, str(tmp_path / "job"))

    query = job.start(
        spark.readStream.schema(schemas.PROBE_ATTEMPTS).parquet(input_dir), "1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "cert_status") == [("invalid",)]
        create_attempts_df(spark, [make_attempt(2, attempt=2)]).write.parquet(
            input_dir, mode="append"
        )
        query.processAllAvailable()
        assert collect_sorted_rows(job.result(), "cert_status") == [("valid",)]
    finally:
        query.stop()


def test_backfill_processes_batches_in_order_and_is_idempotent(spark, tmp_path):
    log_path = tmp_path / "log.parquet"
    pq.write_table(
        create_arrow_table(schemas.PROBE_ATTEMPTS, make_attempt_history([{}] * 6)),
        log_path,
    )

    for _ in range(2):
        job = VerdictStream(spark, str(tmp_path / "job"))
        assert (
            backfill(job, str(log_path), schemas.PROBE_ATTEMPTS, batches=3).count() == 6
        )
        batch_dfs = [
            spark.read.parquet(str(path))
            for path in sorted(tmp_path.glob("job/checks/*"))
        ]
        assert [collect_sorted_rows(batch_df, "run_id") for batch_df in batch_dfs] == [
            [(0,), (1,)],
            [(2,), (3,)],
            [(4,), (5,)],
        ]


def test_backfill_limits_batch_size_for_log_partitioned_by_run(spark, tmp_path):
    log_path = str(tmp_path / "log")
    job = VerdictStream(spark, str(tmp_path / "job"))
    create_attempts_df(spark, make_attempt_history([{}] * 6)).write.partitionBy(
        "run_id"
    ).parquet(log_path)

    verdicts_df = backfill(job, log_path, schemas.PROBE_ATTEMPTS, batch_bytes=1)

    assert collect_sorted_rows(verdicts_df, "run_id") == [
        (run_id,) for run_id in range(6)
    ]
    assert len(list(tmp_path.glob("job/checks/*"))) == 6
