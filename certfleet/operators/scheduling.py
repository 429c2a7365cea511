"""Schedule endpoints for probing and find coverage gaps in earlier runs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    days_until_expiry,
    expiry_status,
)
from certfleet.functions.times import floor_div, timestamp_lit
from certfleet.functions.vocabulary import VALID
from certfleet.operators.ordering import forward_fill, add_row_index
from certfleet.operators.probing import MAX_ATTEMPTS, TIMEOUT_MS
from certfleet.operators.runs import get_finished_runs
from certfleet.operators.skew import broadcast_or_skew_join
from certfleet.operators.verdicts import (
    CHECK_KEY,
    deduplicate_attempts,
    get_latest_checks,
)


def endpoints_due(
    hosts: DataFrame,
    checks: DataFrame,
    now: datetime,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    max_age: timedelta = timedelta(days=7),
) -> DataFrame:
    """Return the listed endpoints due for a probe, each with its highest-priority reason."""
    current_status = expiry_status(
        days_until_expiry(F.col("not_after_s"), timestamp_lit(now)), expiry_threshold
    )
    reason = (
        F.when(F.col("last_checked_at").isNull(), "never_checked")
        .when(~F.col("is_valid"), "failed")
        .when(current_status != VALID, "expiring")
        .when(F.col("last_checked_at") < timestamp_lit(now - max_age), "stale")
    )
    latest_checks = get_latest_checks(checks).select(
        "endpoint_id",
        "is_valid",
        "not_after_s",
        F.col("observed_at").alias("last_checked_at"),
    )
    return (
        hosts.join(latest_checks, "endpoint_id", "left")
        .select(
            "endpoint_id", "hostname", "port", reason.alias("reason"), "last_checked_at"
        )
        .filter(F.col("reason").isNotNull())
    )


def estimate_wait_times(hosts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Return each listed endpoint's mean wait per run. Missing measurements count as timeouts."""
    wait_ms = F.when(F.col("elapsed_ms") >= 0, F.col("elapsed_ms")).otherwise(
        TIMEOUT_MS
    )
    mean_waits = (
        deduplicate_attempts(attempts, *CHECK_KEY, wait_ms.alias("wait_ms"))
        .groupBy("endpoint_id")
        .agg(
            floor_div(F.sum("wait_ms"), F.count_distinct("run_id")).alias("expected_ms")
        )
    )
    return (
        hosts.select("endpoint_id")
        .join(mean_waits, "endpoint_id", "left")
        .fillna({"expected_ms": MAX_ATTEMPTS * TIMEOUT_MS})
    )


def plan_probe_batches(
    hosts: DataFrame, attempts: DataFrame, num_batches: int = 32
) -> DataFrame:
    """Split the host list into batches of roughly equal expected wait time.

    Endpoints are assigned slowest first in snake order (round-robin, reversing on each pass), so
    any two batches differ by no more than the wait time of the slowest endpoint.
    """
    ranked = add_row_index(
        estimate_wait_times(hosts, attempts),
        [F.desc("expected_ms"), "endpoint_id"],
        "position",
    )
    cycle_position = F.col("position") % (2 * num_batches)
    batch_no = F.least(cycle_position, 2 * num_batches - 1 - cycle_position).cast("int")
    return ranked.select("endpoint_id", "expected_ms", batch_no.alias("batch_no"))


def find_coverage_gaps(
    hosts: DataFrame, runs: DataFrame, attempts: DataFrame
) -> DataFrame:
    """Find listed endpoints that finished runs missed, and probed endpoints that are not listed."""
    finished_runs = get_finished_runs(runs).select("run_id", "started_at")
    was_expected = F.col("started_at") >= F.coalesce("added_at", "started_at")
    checks = attempts.groupBy(*CHECK_KEY).agg(
        F.max("observed_at").alias("last_attempt_at")
    )
    probed_endpoints = (
        broadcast_or_skew_join(checks, finished_runs, ["run_id"])
        .join(hosts.select("endpoint_id", "added_at"), "endpoint_id", "left")
        .groupBy("endpoint_id")
        .agg(
            F.count_if(was_expected).alias("attended_runs"),
            F.max("last_attempt_at").alias("last_attempt_at"),
        )
    )
    is_listed = F.col("expected_runs").isNotNull()
    missed_runs = F.col("expected_runs") - F.coalesce("attended_runs", F.lit(0))
    gap_type = (
        F.when(~is_listed, "unlisted")
        .when(F.col("last_attempt_at").isNull(), "never_probed")
        .otherwise("skipped")
    )
    return (
        _count_expected_runs(hosts, finished_runs)
        .join(probed_endpoints, "endpoint_id", "full")
        .filter(~is_listed | (missed_runs > 0))
        .select(
            "endpoint_id",
            gap_type.alias("gap"),
            F.coalesce("expected_runs", F.lit(0)).alias("expected_runs"),
            F.coalesce(missed_runs, F.lit(0)).alias("missed_runs"),
            "last_attempt_at",
        )
    )


def _count_expected_runs(hosts: DataFrame, runs: DataFrame) -> DataFrame:
    """Count, for each listed endpoint, the runs that started at or after the time it was added.

    Run starts and host additions are unioned into one timeline, newest first. Each run gets a
    cumulative run count, which is then forward-filled onto the endpoint rows.
    """
    cumulative_runs = F.count("*").over(Window.orderBy(F.desc("started_at")))
    run_starts = runs.select(
        (-F.unix_micros("started_at")).alias("age"),
        cumulative_runs.alias("expected_runs"),
    )
    max_age_sentinel = F.lit(2**63 - 1)
    host_additions = hosts.select(
        "endpoint_id",
        F.coalesce(-F.unix_micros("added_at"), max_age_sentinel).alias("age"),
    )
    timeline = run_starts.unionByName(host_additions, allowMissingColumns=True)
    # Runs have a null endpoint_id and nulls sort first, so a run tied with an addition is counted.
    return (
        forward_fill(timeline, [], ["age", "endpoint_id"], "expected_runs")
        .filter(F.col("endpoint_id").isNotNull())
        .select(
            "endpoint_id", F.coalesce("expected_runs", F.lit(0)).alias("expected_runs")
        )
    )
