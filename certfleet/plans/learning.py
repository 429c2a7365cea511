"""ML jobs trained on the attempt log. Supervised jobs return predictions with held-out labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.learning import (
    anomalies,
    check_failure,
    error_causes,
    error_families,
    missed_renewal,
)
from certfleet.operators.errors import group_unknown_errors
from certfleet.plans.defaults import RENEWAL_CUTOFF, TRAINING_CUTOFF
from certfleet.plans.inputs import load_all_checks, load_successful_checks
from certfleet.sources.fleet import Fleet


def predict_check_failure(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict failure probability for each check at or after the cutoff from endpoint history."""
    return check_failure.predict_check_failure(
        load_all_checks(Fleet(spark, data_dir)), cutoff
    )


def predict_missed_renewal(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    cutoff: datetime = RENEWAL_CUTOFF,
) -> DataFrame:
    """Predict the 18-day lapse probability of each certificate nearing expiry at the cutoff."""
    fleet = Fleet(spark, data_dir)
    checks = load_all_checks(fleet, expiry_threshold)
    return missed_renewal.predict_missed_renewal(checks, fleet.hosts(), cutoff)


def learn_error_cause(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the cause of each error, training on triage labels from before the cutoff."""
    fleet = Fleet(spark, data_dir)
    return error_causes.learn_error_cause(
        fleet.attempts(), fleet.triage_labels(), cutoff
    )


def cluster_unknown_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster errors that match no rule, with keywords per cluster for writing new rules."""
    return error_families.cluster_error_templates(
        group_unknown_errors(Fleet(spark, data_dir).attempts())
    )


def detect_endpoint_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find checks deviating from an endpoint's baseline (possible interception or bad deploy)."""
    return anomalies.endpoint_anomalies(load_successful_checks(Fleet(spark, data_dir)))
