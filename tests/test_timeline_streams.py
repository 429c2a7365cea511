"""Tests that streams tracking endpoint check history scan each batch a bounded number of times."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from certfleet.streaming import verdicts
from certfleet.streaming.verdicts import StatusAlertStream, TeamSummaryStream
from tests.support.reads import rows_read
from tests.support.rows import (
    DAY,
    NOW,
    TIMEOUT_ERROR,
    make_attempt,
    make_attempt_history,
    create_hosts_df,
    collect_sorted_rows,
)
from tests.test_streaming import FileStreamHarness, make_failed_attempt

NUM_CHECKS = 400


def test_team_summary_scans_batch_at_most_three_times(spark, tmp_path):
    hosts_df = create_hosts_df(spark, [{"endpoint_id": 1, "team": "web"}])
    harness = FileStreamHarness(spark, tmp_path, TeamSummaryStream, hosts=hosts_df)
    first_attempt, *remaining_attempts = make_attempt_history(
        [{}] * NUM_CHECKS + [TIMEOUT_ERROR]
    )
    harness.deliver(first_attempt)

    with rows_read(spark) as rows_per_stage:
        summary_df = harness.deliver(*remaining_attempts)

    assert collect_sorted_rows(summary_df) == [
        ("web", 0, 0, 0, 1, NOW + NUM_CHECKS * DAY)
    ]
    assert NUM_CHECKS <= sum(rows_per_stage) < 4 * NUM_CHECKS


def test_team_summary_handles_empty_batches_null_keys_and_duplicates(spark, tmp_path):
    hosts_df = create_hosts_df(
        spark, [{"endpoint_id": 1, "team": "web"}, {"endpoint_id": 2, "team": None}]
    )
    harness = FileStreamHarness(
        spark, tmp_path, TeamSummaryStream, hosts=hosts_df.union(hosts_df)
    )
    assert collect_sorted_rows(harness.deliver()) == []

    edge_cases = [
        make_attempt(1, run_id=None),
        make_failed_attempt(2, endpoint_id=None),
        make_attempt(
            3, endpoint_id=2, observed_at=None, hostname=None, error=TIMEOUT_ERROR
        ),
    ]
    expected = [("unassigned", 0, 0, 0, 2, NOW), ("web", 1, 0, 0, 0, NOW)]
    assert collect_sorted_rows(harness.deliver(*edge_cases, *edge_cases)) == expected
    assert collect_sorted_rows(harness.deliver()) == expected


def test_team_summary_recovers_from_mid_batch_crash(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, TeamSummaryStream, hosts=create_hosts_df(spark, [])
    )
    crash_patch = mock.patch.object(
        TeamSummaryStream, "follow", side_effect=OSError("made-up crash")
    )
    with crash_patch, pytest.raises(StreamingQueryException, match="made-up crash"):
        harness.deliver(*make_attempt_history([{}] * 6 + [TIMEOUT_ERROR]))

    assert collect_sorted_rows(harness.deliver()) == [
        ("unassigned", 0, 0, 0, 1, NOW + 6 * DAY)
    ]


def test_alerts_handle_late_attempt_without_extra_history_scans(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, StatusAlertStream)
    assert collect_sorted_rows(
        harness.deliver(*make_attempt_history([TIMEOUT_ERROR] * NUM_CHECKS)), "run_id"
    ) == [(0,)]

    with rows_read(spark) as rows_per_stage:
        alerts_df = harness.deliver(make_attempt(1, run_id=0, attempt=2))

    assert collect_sorted_rows(alerts_df, "run_id", "alert") == [(1, "raised")]
    assert NUM_CHECKS <= sum(rows_per_stage) < 5 * NUM_CHECKS


def test_recent_and_historical_alerts_are_retracted_despite_crash(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, StatusAlertStream)
    harness.deliver(
        *make_attempt_history([{}] * 6 + [TIMEOUT_ERROR]),
        *make_attempt_history([TIMEOUT_ERROR] + [{}] * 6, endpoint_id=9)
    )
    crash_patch = mock.patch.object(
        verdicts, "_tails_of", side_effect=OSError("made-up crash")
    )
    with crash_patch, pytest.raises(StreamingQueryException, match="made-up crash"):
        harness.deliver(
            make_attempt(1, run_id=6, attempt=2, observed_at=NOW + 6 * DAY),
            make_attempt(2, run_id=0, attempt=2, endpoint_id=9),
            make_failed_attempt(3, run_id=7, endpoint_id=5),
        )

    assert collect_sorted_rows(harness.deliver(), "endpoint_id", "run_id", "alert") == [
        (5, 7, "raised")
    ]


def test_alerts_handle_empty_batches_and_duplicates_and_skip_null_keys(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, StatusAlertStream)
    assert collect_sorted_rows(harness.deliver()) == []

    edge_cases = [
        make_failed_attempt(1, run_id=None),
        make_failed_attempt(2, endpoint_id=None),
        make_failed_attempt(3, endpoint_id=2),
    ]
    columns = ("endpoint_id", "run_id", "alert")
    assert collect_sorted_rows(harness.deliver(*edge_cases, *edge_cases), *columns) == [
        (2, 1, "raised")
    ]
    assert collect_sorted_rows(
        harness.deliver(*edge_cases, make_attempt(4)), *columns
    ) == [
        (1, 1, "cleared"),
        (2, 1, "raised"),
    ]
