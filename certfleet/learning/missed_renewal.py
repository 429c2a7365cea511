"""Prediction of which certificates will expire without being renewed."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import days_until_expiry
from certfleet.functions.times import SECONDS_PER_DAY, timestamp_lit, to_micros
from certfleet.functions.vocabulary import EXPIRED, EXPIRING_SOON
from certfleet.learning.logistic import feature_cross, predict_probability
from certfleet.operators.ownership import with_team
from certfleet.operators.verdicts import (
    preceding_checks_window,
    endpoint_timeline_window,
)
from certfleet.sources.workspace import materialize


def predict_missed_renewal(
    checks: DataFrame,
    hosts: DataFrame,
    cutoff: datetime,
    horizon: timedelta = timedelta(days=18),
) -> DataFrame:
    """Predict the lapse probability within ``horizon`` for endpoints expiring soon at the cutoff.

    The model is trained on earlier expiry warnings whose horizon had elapsed by the cutoff.
    Features use only past data. The actual outcome is returned as ``lapsed``.
    """
    timeline = endpoint_timeline_window()
    observed_at = F.col("observed_at")
    cutoff_ts = timestamp_lit(cutoff)
    is_current = (observed_at < cutoff_ts) & ~(
        F.lead(observed_at).over(timeline) < cutoff_ts
    ).eqNullSafe(True)
    next_lapse = F.min(F.when(F.col("cert_status") == EXPIRED, observed_at)).over(
        timeline.rowsBetween(1, Window.unboundedFollowing)
    )
    time_to_lapse = F.unix_micros(next_lapse) - F.unix_micros("asked_at")

    features = _build_features(horizon)
    warnings = materialize(
        _with_renewal_history(with_team(checks, hosts))
        .withColumn("is_current", is_current)
        .withColumn(
            "asked_at", F.when(F.col("is_current"), cutoff_ts).otherwise(observed_at)
        )
        .withColumn("lapsed", (time_to_lapse < to_micros(horizon)).eqNullSafe(True))
        .filter(F.col("cert_status") == EXPIRING_SOON)
        .filter(F.col("is_current") | (observed_at <= timestamp_lit(cutoff - horizon)))
        .withColumns(features)
        .select("endpoint_id", "days_to_expiry", "is_current", "lapsed", *features),
        "renewal-features",
    )
    current = F.col("is_current")
    return predict_probability(
        warnings.filter(~current),
        warnings.filter(current),
        features,
        "lapsed",
        "lapse_probability",
    ).select("endpoint_id", "days_to_expiry", "lapse_probability", "lapsed")


def _with_renewal_history(checks: DataFrame) -> DataFrame:
    """Add the endpoint's last renewal lead time in days, and whether it has lapsed before."""
    cumulative_window = endpoint_timeline_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    expiry_s = F.when(F.col("is_valid"), F.col("not_after_s"))
    prev_expiry_s = F.col("previous_end")
    lead_days = F.when(
        expiry_s > prev_expiry_s, days_until_expiry(prev_expiry_s, F.col("observed_at"))
    )
    return checks.withColumn(
        "previous_end",
        F.last(expiry_s, ignorenulls=True).over(preceding_checks_window()),
    ).withColumns(
        {
            "last_lead_days": F.last(lead_days, ignorenulls=True).over(
                cumulative_window
            ),
            "lapsed_before": F.bool_or(F.col("cert_status") == EXPIRED).over(
                cumulative_window
            ),
        }
    )


def _build_features(horizon: timedelta) -> dict[str, Column]:
    days_remaining = days_until_expiry(F.col("not_after_s"), F.col("asked_at"))
    expires_in_horizon = days_remaining < horizon.days
    lifetime_s = F.col("not_after_s") - F.col("not_before_s")
    lifetime_days = F.greatest(lifetime_s / SECONDS_PER_DAY, F.lit(1))
    remaining_life_bucket = F.floor(10 * days_remaining / lifetime_days)
    is_renewal_overdue = days_remaining < F.col("last_lead_days")
    return {
        "time_left": feature_cross(F.floor(days_remaining / 3)),
        "life_left": feature_cross(expires_in_horizon, remaining_life_bucket),
        "lifetime": feature_cross(expires_in_horizon, F.floor(F.log2(lifetime_days))),
        "habit": feature_cross(expires_in_horizon, is_renewal_overdue, "lapsed_before"),
        "owner": feature_cross(expires_in_horizon, "team"),
        "signer": feature_cross(expires_in_horizon, "cert_issuer"),
    }
