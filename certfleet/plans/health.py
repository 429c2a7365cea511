"""Jobs that track fleet and endpoint health over time."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators import dns, errors, history, reconciliation, runs
from certfleet.operators.verdicts import grade_attempts
from certfleet.plans.defaults import AS_OF
from certfleet.plans.inputs import load_all_checks, latest_run_checks
from certfleet.sources.agent_lines import get_accepted_attempts
from certfleet.sources.fleet import Fleet
from certfleet.sources.tables import replace_table
from certfleet.sources.workspace import new_scratch_path


def run_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Summarize fleet health for each finished run, by status and failure category."""
    fleet = Fleet(spark, data_dir)
    return runs.compute_run_trend(
        load_all_checks(fleet, expiry_threshold), fleet.runs()
    )


def run_diff(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Return the differences between the last two finished runs."""
    fleet = Fleet(spark, data_dir)
    older, newer = (latest_run_checks(fleet, expiry_threshold, skip) for skip in (1, 0))
    return runs.run_diff(older, newer)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warnings each candidate expiry threshold would have raised, per run."""
    return runs.sweep_thresholds(load_all_checks(Fleet(spark, data_dir)))


def regrade_with_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run's settings and count its checks using that run's expiry threshold."""
    fleet = Fleet(spark, data_dir)
    return runs.regrade_with_run_settings(load_all_checks(fleet), fleet.runs())


def status_history(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the periods in which each endpoint's verdict was unchanged and return the table."""
    checks = load_all_checks(Fleet(spark, data_dir), expiry_threshold)
    periods = history.build_status_history(checks)
    return replace_table(
        periods, f"{output_dir or new_scratch_path(spark, 'history')}/periods"
    )


def lapse_incidents(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Find incidents where an endpoint served an expired certificate, with prior warnings."""
    checks = load_all_checks(Fleet(spark, data_dir), expiry_threshold)
    return history.find_lapse_incidents(checks)


def endpoint_availability(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute the fraction of time each endpoint served a valid certificate, per month."""
    return history.compute_monthly_availability(
        load_all_checks(Fleet(spark, data_dir)), now
    )


def flapping_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints that switched between success and failure four times within three weeks."""
    return history.find_flapping_endpoints(load_all_checks(Fleet(spark, data_dir)))


def shared_address_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses shared by five or more endpoints, half of them unreachable in the same run."""
    fleet = Fleet(spark, data_dir)
    return dns.find_shared_address_outages(load_all_checks(fleet), fleet.dns_records())


def reconcile_agent_checks(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Reconcile each agent check with the nearest central check of the same address."""
    fleet = Fleet(spark, data_dir)
    agent_checks = grade_attempts(
        get_accepted_attempts(fleet.agent_lines()), expiry_threshold
    )
    return reconciliation.reconcile(
        agent_checks, load_all_checks(fleet, expiry_threshold)
    )


def retry_effectiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize retry success rate and wait time per failure category."""
    return errors.summarize_retry_effectiveness(Fleet(spark, data_dir).attempts())


def unknown_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors that match no classification rule by message template."""
    return errors.group_unknown_errors(Fleet(spark, data_dir).attempts())
