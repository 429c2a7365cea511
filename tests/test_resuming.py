"""Tests for resuming checkpointed steps and fingerprinting their input tables."""

from unittest import mock

from certfleet.sources.workspace import run_or_resume_step, fingerprint_tables


def test_completed_step_is_not_rerun(spark, tmp_path):
    step = mock.Mock(return_value=spark.range(3))
    results = [
        sorted(run_or_resume_step(spark, step, str(tmp_path)).collect())
        for _ in range(2)
    ]
    assert results == [[(0,), (1,), (2,)]] * 2
    assert step.call_count == 1


def test_incomplete_step_output_is_ignored_but_not_deleted(spark, tmp_path):
    no_success_marker_options = {
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False
    }
    spark.range(9).write.options(**no_success_marker_options).parquet(f"{tmp_path}/0")
    assert run_or_resume_step(spark, lambda: spark.range(3), str(tmp_path)).count() == 3
    assert spark.read.parquet(f"{tmp_path}/0").count() == 9


def test_fingerprint_changes_only_when_a_table_changes(spark, tmp_path):
    paths = [f"{tmp_path}/one", f"{tmp_path}/other"]

    def compute_fingerprint() -> str:
        return fingerprint_tables(*map(spark.read.parquet, paths))

    for path in paths:
        spark.range(0).write.parquet(path)
    fingerprints = [compute_fingerprint()]
    for path in paths:
        spark.range(2).write.parquet(path, mode="append")
        fingerprints.append(compute_fingerprint())
    assert len(set(fingerprints)) == 3
    assert compute_fingerprint() == fingerprints[-1]
