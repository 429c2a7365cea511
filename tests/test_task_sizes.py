"""Tests that jobs over the full attempt log scale task count, not task size, with row count."""

import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from certfleet.learning.anomalies import endpoint_anomalies
from certfleet.operators import retention
from certfleet.operators.housekeeping import compact_attempt_log
from certfleet.sources.tables import ParquetTable
from tests.support import rows
from tests.test_scaling import get_query_plan, get_plan_operators

ROWS_PER_TASK = 50


@pytest.fixture(scope="module")
def small_tasks(spark):
    """Return a session with too few shuffle partitions for its rows-per-task target."""
    session = spark.newSession()
    session.conf.set("spark.certfleet.rowsPerTask", str(ROWS_PER_TASK))
    session.conf.set("spark.certfleet.rowsPerSlice", "10")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


def test_anomaly_detection_scales_partitions_with_check_count(small_tasks):
    num_tasks = small_tasks.sparkContext.defaultParallelism + 3
    endpoint_ids = range(num_tasks * ROWS_PER_TASK // 5)
    outcomes = [{}, {}, {}, {}, rows.make_certificate(ends=rows.NOW + 60 * rows.DAY)]
    attempts = [
        attempt
        for endpoint_id in endpoint_ids
        for attempt in rows.make_attempt_history(outcomes, endpoint_id)
    ]

    anomalies_df = endpoint_anomalies(rows.create_checks_df(small_tasks, attempts))

    partition_counts = re.findall(
        r"hashpartitioning\(endpoint_id#\w+, (\d+)\)", get_query_plan(anomalies_df)
    )
    assert partition_counts == [str(num_tasks)]
    assert get_plan_operators(anomalies_df).count("Sort") == 2
    assert rows.collect_sorted_rows(
        anomalies_df, "endpoint_id", "run_id", "suspicion"
    ) == [(endpoint_id, 4, "wrong_deployment") for endpoint_id in endpoint_ids]


def test_compaction_splits_large_date_partition_and_uses_one_task_per_file(
    small_tasks, tmp_path
):
    same_day_attempts = [rows.make_attempt(attempt_id) for attempt_id in range(420)]
    attempts_df = rows.create_attempts_df(
        small_tasks,
        same_day_attempts + same_day_attempts[:5] + rows.make_attempt_history([{}] * 6),
    )

    with mock.patch.object(ParquetTable, "replace_partitions") as mock_write:
        compact_attempt_log(attempts_df, str(tmp_path))

    by_partition = mock_write.call_args.args[0].groupBy(F.spark_partition_id())
    _, row_counts, date_counts = zip(
        *by_partition.agg(F.count("*"), F.count_distinct("observed_date")).collect()
    )
    assert sum(row_counts) == 426
    assert max(row_counts) < 1.5 * ROWS_PER_TASK
    assert set(date_counts) == {1}


def test_archiving_writes_attempts_without_extra_shuffle(small_tasks, tmp_path):
    retries = [
        rows.make_attempt(n, run_id=1, observed_at=rows.NOW + rows.DAY)
        for n in range(99)
    ]
    attempts_df = rows.create_attempts_df(
        small_tasks, rows.make_attempt_history([{}] * 4) + retries + retries[:9]
    )
    log = retention.ArchivingLog(small_tasks, str(tmp_path))
    append_patch_kwargs = {"autospec": True, "side_effect": ParquetTable.append}

    with (
        mock.patch.object(
            retention, "swap_table", wraps=retention.swap_table
        ) as mock_swap,
        mock.patch.object(ParquetTable, "append", **append_patch_kwargs) as mock_append,
    ):
        log.take_in(attempts_df.filter("attempt_id >= 50"))
        log.take_in(attempts_df)
        retention_report_df = log.retire(rows.NOW + 3 * rows.DAY)

    assert rows.collect_sorted_rows(retention_report_df.drop("endpoint_id")) == [
        (0, "period_start", 1, 0),
        (1, "archived", 0, 100),
        (2, "archived", 0, 1),
        (3, "recent", 1, 0),
    ]
    assert rows.collect_row_counts(
        log.log().unionByName(log.archive.read())
    ) == rows.collect_row_counts(attempts_df.distinct())
    ingest_ops, _, retained_ops = (
        get_plan_operators(call.args[0]) for call in mock_swap.call_args_list
    )
    assert [op for op in ingest_ops if op in ("Exchange", "Sort")] == [
        "Exchange",
        "Sort",
    ]
    assert not [
        op
        for op in retained_ops + get_plan_operators(mock_append.call_args.args[1])
        if "Exchange" in op
    ]
    assert "BroadcastExchange" not in get_plan_operators(retention_report_df)
