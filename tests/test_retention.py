"""Tests that archiving old attempts limits log scans and handles null keys."""

import pytest

from certfleet.operators.retention import ArchivingLog
from certfleet.plans.storage import retire_old_attempts
from tests.support.reads import rows_read
from tests.support.rows import (
    DAY,
    NOW,
    make_attempt,
    create_attempts_df,
    make_attempt_history,
    collect_sorted_rows,
    write_fleet,
)


def test_archiving_avoids_log_recount_and_reads_back_old_attempts_once(spark, tmp_path):
    retries = [
        make_attempt(n, run_id=1, attempt=2, observed_at=NOW + DAY) for n in range(100)
    ]
    attempts = make_attempt_history([{}] * 4) + retries * 3
    data_dir = write_fleet(tmp_path, probe_attempts=attempts)

    with rows_read(spark) as rows_by_stage:
        outcomes = retire_old_attempts(spark, data_dir, cutoff=NOW + 3 * DAY)

    assert collect_sorted_rows(outcomes, "run_id", "archived_attempts") == [
        (0, 0),
        (1, 101),
        (2, 1),
        (3, 0),
    ]
    logged_count = 104
    old_count = 103
    summary_count = 10
    assert (
        0
        < sum(rows_by_stage)
        <= 3 * len(attempts) + 4 * logged_count + old_count + summary_count
    )


def test_null_timestamps_count_as_old_and_recent_null_key_attempts_are_retained(
    spark, tmp_path
):
    attempts_with_nulls = [
        make_attempt(1, run_id=1, attempt=2, observed_at=None),
        make_attempt(2, run_id=3, attempt=2, observed_at=None),
        make_attempt(3, run_id=None, observed_at=NOW + 3 * DAY),
        make_attempt(4, endpoint_id=None, observed_at=NOW + 3 * DAY),
        make_attempt(None, run_id=2, attempt=2),
    ]
    data_dir = write_fleet(
        tmp_path,
        probe_attempts=make_attempt_history([{}] * 4) + attempts_with_nulls * 2,
    )

    assert collect_sorted_rows(
        retire_old_attempts(spark, data_dir, cutoff=NOW + 3 * DAY)
    ) == [
        (None, 1, "archived", 1, 0),
        (0, 1, "period_start", 1, 0),
        (1, None, "archived", 1, 0),
        (1, 1, "archived", 0, 2),
        (2, 1, "archived", 0, 2),
        (3, 1, "recent", 2, 0),
    ]


@pytest.mark.parametrize("checks", [0, 3])
def test_archives_nothing_from_empty_or_recent_log(spark, tmp_path, checks):
    log = ArchivingLog(spark, str(tmp_path))
    log.take_in(create_attempts_df(spark, make_attempt_history([{}] * checks)))

    assert collect_sorted_rows(log.retire(NOW), "outcome") == [("recent",)] * checks
    assert not (tmp_path / "archive").exists()
