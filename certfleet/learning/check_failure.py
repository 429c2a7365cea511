"""Prediction of whether an endpoint will fail its next check."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.certificates import days_until_expiry
from certfleet.functions.hostnames import is_valid_hostname, is_valid_port
from certfleet.functions.times import timestamp_lit
from certfleet.functions.vocabulary import EXPIRED
from certfleet.learning.logistic import feature_cross, predict_probability
from certfleet.operators.verdicts import (
    preceding_checks_window,
    endpoint_timeline_window,
)
from certfleet.sources.workspace import materialize


def predict_check_failure(checks: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on checks before the cutoff and predict ``failure_probability`` for the rest.

    Features use only the check's address, its timestamp and the endpoint's earlier checks. The
    check's own outcome is not a feature; it is returned as ``failed`` for model evaluation.
    """
    features = _build_features()
    dataset = materialize(
        checks.select(
            "run_id",
            "endpoint_id",
            (F.col("observed_at") < timestamp_lit(cutoff)).alias("known"),
            (~F.col("is_valid")).alias("failed"),
            *(feature.alias(name) for name, feature in features.items()),
        ),
        "check-features",
    )
    is_train = F.col("known")
    return predict_probability(
        dataset.filter(is_train),
        dataset.filter(~is_train),
        features,
        "failed",
        "failure_probability",
    ).select("run_id", "endpoint_id", "failure_probability", "failed")


def _build_features() -> dict[str, Column]:
    timeline = endpoint_timeline_window()
    preceding = preceding_checks_window()
    failed = ~F.col("is_valid")
    failure_lags = [F.lag(failed, offset).over(timeline) for offset in range(1, 5)]
    last_reason = F.lag(F.coalesce("reason", "cert_status")).over(timeline)
    failure_rate_bucket = F.ceil(10 * F.avg(failed.cast("int")).over(preceding))

    last_expiry_s = F.last(
        F.when(~failed, F.col("not_after_s")), ignorenulls=True
    ).over(preceding)
    has_expired = days_until_expiry(last_expiry_s, F.col("observed_at")) < 0
    previously_expired = F.bool_or(F.col("cert_status") == EXPIRED).over(preceding)
    address_validity = feature_cross(
        is_valid_hostname(F.col("hostname")), is_valid_port(F.col("port"))
    )
    return {
        "recent_outcomes": feature_cross(*failure_lags),
        "last_reason": feature_cross(last_reason, failure_lags[1]),
        "track_record": feature_cross(failure_rate_bucket, failure_lags[0]),
        "certificate_outlook": feature_cross(
            has_expired, previously_expired, last_reason
        ),
        "address": feature_cross(address_validity, failure_lags[0]),
    }
