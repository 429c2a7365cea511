"""Select runs and compare fleet health across runs and expiry thresholds."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions import strict_json
from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    validate_threshold,
    expiry_status,
)
from certfleet.functions.counts import failure_counts, status_counts, sum_if
from certfleet.functions.vocabulary import FAILURE_COLUMNS, STATUS_COLUMNS, VALID

RUN_ORDER = ("started_at", "run_id")
CANDIDATE_THRESHOLDS = (0, 7, 14, 30, 60, 90)


def get_finished_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that reached the end of the host list."""
    return runs.filter(F.col("finished_at").isNotNull())


def get_stopped_runs(runs: DataFrame) -> DataFrame:
    """Return the runs that stopped early."""
    return runs.filter(F.col("finished_at").isNull())


def get_latest_run(runs: DataFrame, offset: int = 0) -> DataFrame:
    """Return the latest run after skipping ``offset`` runs, as a DataFrame of at most one row."""
    return runs.orderBy(*(F.desc(name) for name in RUN_ORDER)).offset(offset).limit(1)


def filter_latest_finished_run(
    attempts: DataFrame, runs: DataFrame, offset: int = 0
) -> DataFrame:
    """Return the latest finished run's attempts. The run ID filter is pushed down to the scan."""
    run_id = get_latest_run(get_finished_runs(runs), offset).select("run_id").scalar()
    return attempts.filter(F.col("run_id") == run_id)


def split_into_run_batches(attempts: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split attempts into equal-width run ID ranges, so that no run spans two batches."""
    min_run_id, max_run_id = attempts.agg(F.min("run_id"), F.max("run_id")).first()
    if min_run_id is None:
        return []
    range_size = (max_run_id - min_run_id) // num_batches + 1
    return [
        attempts.filter(
            F.col("run_id").between(start, min(start + range_size - 1, max_run_id))
        )
        for start in range(min_run_id, max_run_id + 1, range_size)
    ]


def compute_run_trend(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Count checks by status and failure category per finished run, with the change in findings."""
    counts = checks.groupBy("run_id").agg(
        F.count("*").alias("checks"), *status_counts(), *failure_counts()
    )
    count_columns = ["checks", *STATUS_COLUMNS.values(), *FAILURE_COLUMNS.values()]
    findings = F.col("checks") - F.col("valid")
    # One row per run, so the unpartitioned window is small.
    previous_findings = F.lag(findings).over(Window.orderBy(*RUN_ORDER))
    return (
        get_finished_runs(runs)
        .join(counts, "run_id", "left")
        .fillna(0, count_columns)
        .select(
            "run_id",
            *count_columns,
            F.try_divide(findings, F.col("checks")).alias("finding_rate"),
            (findings - previous_findings).alias("findings_change"),
        )
    )


def run_diff(older_checks: DataFrame, newer_checks: DataFrame) -> DataFrame:
    """Return endpoints that were added, dropped, or changed status or category between two runs."""

    def to_join_side(checks: DataFrame, alias: str) -> DataFrame:
        verdict = F.struct("cert_status", "issue_category").alias("verdict")
        return checks.select(
            "endpoint_id", F.struct("hostname", "port", verdict).alias(alias)
        )

    old = F.col("old.verdict")
    new = F.col("new.verdict")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "dropped")
        .when(old["cert_status"] == VALID, "new_finding")
        .when(new["cert_status"] == VALID, "resolved")
        .otherwise("changed")
    )
    latest = F.coalesce("new", "old")
    return (
        to_join_side(older_checks, "old")
        .join(to_join_side(newer_checks, "new"), "endpoint_id", "full")
        .filter(~old.eqNullSafe(new))
        .select(
            "endpoint_id",
            latest["hostname"].alias("hostname"),
            latest["port"].alias("port"),
            change_kind.alias("change_kind"),
            old["cert_status"].alias("old_status"),
            old["issue_category"].alias("old_category"),
            new["cert_status"].alias("new_status"),
            new["issue_category"].alias("new_category"),
        )
    )


def sweep_thresholds(
    checks: DataFrame, thresholds: Sequence[float] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count checks by status for each run and candidate expiry threshold."""
    candidates = F.array(*(F.lit(validate_threshold(days)) for days in thresholds))
    histogram = _days_left_histogram(checks)
    return (
        histogram.withColumn(
            "expiry_threshold", F.explode(F.array_distinct(candidates))
        )
        .groupBy("run_id", "expiry_threshold")
        .agg(*_regraded_counts())
    )


def parse_run_settings(runs: DataFrame) -> DataFrame:
    """Return each run's ``settings_status`` and ``expiry_threshold`` (null if none is usable)."""
    settings = F.col("settings")
    raw_threshold = settings["expiry_threshold"]
    status = (
        F.when(F.col("settings_json").isNull(), "missing")
        .when(~strict_json.is_json_object(F.col("settings_json")), "malformed")
        .when(settings[strict_json.CORRUPT_RECORD_FIELD].isNotNull(), "not_numeric")
        .when(raw_threshold.isNull(), "default")
        .when(strict_json.is_number(raw_threshold), "given")
        .otherwise("not_numeric")
    )
    threshold = F.when(status == "default", DEFAULT_EXPIRY_THRESHOLD).when(
        status == "given", raw_threshold.try_cast("double")
    )
    parsed = strict_json.parse_fields(
        F.col("settings_json"), "expiry_threshold variant"
    )
    return runs.withColumn("settings", parsed).select(
        "run_id", status.alias("settings_status"), threshold.alias("expiry_threshold")
    )


def regrade_with_run_settings(checks: DataFrame, runs: DataFrame) -> DataFrame:
    """Count checks by status using each run's threshold. Unusable settings give null counts."""
    has_threshold = F.col("expiry_threshold").isNotNull()
    return (
        parse_run_settings(runs)
        .join(_days_left_histogram(checks), "run_id", "left")
        .groupBy("run_id", "settings_status", "expiry_threshold")
        .agg(*_regraded_counts())
        .withColumns(
            {
                name: F.when(has_threshold, F.col(name))
                for name in STATUS_COLUMNS.values()
            }
        )
    )


def _days_left_histogram(checks: DataFrame) -> DataFrame:
    """Pre-aggregate checks for regrading. The result grows with the date range, not fleet size."""
    return checks.groupBy("run_id", "cert_status", "days_to_expiry").count()


def _regraded_counts() -> list[Column]:
    days = F.col("days_to_expiry")
    status = F.when(days.isNull(), F.col("cert_status")).otherwise(
        expiry_status(days, F.col("expiry_threshold"))
    )
    return [
        sum_if(status == value, F.col("count")).alias(name)
        for value, name in STATUS_COLUMNS.items()
    ]
