"""Anomaly detection against each endpoint's historical baseline."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.times import SECONDS_PER_DAY
from certfleet.functions.vocabulary import NOT_AVAILABLE
from certfleet.operators.skew import skew_join_with_counts, estimate_task_count
from certfleet.operators.verdicts import (
    CHECK_KEY,
    CHECK_ORDER,
    preceding_checks_window,
    endpoint_timeline_window,
)
from certfleet.sources.workspace import materialize, materialize_with_metrics

# Z-score at which a metric is considered anomalous.
_ANOMALY_THRESHOLD = 3.0
# Minimum standard deviation per metric, so that small changes are not flagged when the history
# has low variance. Lifetimes and handshake times are compared on a log scale.
_MIN_LIFETIME_SPREAD = math.log(2) / _ANOMALY_THRESHOLD
_MIN_HANDSHAKE_SPREAD = math.log(4) / _ANOMALY_THRESHOLD
_MIN_RENEWAL_SPREAD = 0.12
# Fraction of a certificate's lifetime that has typically elapsed at renewal.
_DEFAULT_RENEWAL_FRACTION = 2 / 3


def endpoint_anomalies(
    checks: DataFrame, min_history: int = 3, rare_issuer_share: float = 0.01
) -> DataFrame:
    """Return successful checks that deviate from their endpoint's baseline, with the reasons.

    The baseline covers issuer, certificate lifetime, renewal timing and handshake time. It is
    computed from the endpoint's earlier successful checks, and requires at least ``min_history``
    of them. ``signals`` lists the deviations found. A new issuer combined with any other signal is
    flagged as ``interception``, but only if the issuer is rare: seen on a single endpoint, or on
    at most ``rare_issuer_share`` of all endpoints. A certificate that predates the previous one,
    has an unusual lifetime, or was deployed unusually early is flagged as ``wrong_deployment``.
    A new issuer or a slow handshake alone is common and is not reported. An unnamed issuer is
    treated as unknown rather than new.
    """
    columns = (
        "hostname",
        "port",
        "cert_issuer",
        "not_before_s",
        "not_after_s",
        "elapsed_ms",
    )
    valid_checks, metrics = materialize_with_metrics(
        checks.filter("is_valid").select(*CHECK_KEY, *CHECK_ORDER, *columns),
        "fetched",
        endpoints=F.count_distinct("endpoint_id"),
    )
    valid_checks = valid_checks.withColumn("issuer", F.lower("cert_issuer"))
    issuer_counts = valid_checks.groupBy("issuer").agg(
        F.count_distinct("endpoint_id").alias("issuer_endpoints")
    )
    is_rare_issuer = F.col("issuer_endpoints") <= max(
        rare_issuer_share * metrics["endpoints"], 1
    )
    has_issuer_name = ~F.trim("cert_issuer").isin(NOT_AVAILABLE, "")

    signals = {
        "new_issuer": has_issuer_name & (F.col("issuer_seen") == 0),
        "unusual_lifetime": F.col("replaced")
        & (F.abs("lifetime_z") >= _ANOMALY_THRESHOLD),
        "early_replacement": F.col("rhythm_z") <= -_ANOMALY_THRESHOLD,
        "older_certificate": F.col("not_before_s") < F.col("previous.not_before_s"),
        "slow_handshake": F.col("handshake_z") >= _ANOMALY_THRESHOLD,
    }
    active_signals = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in signals.items()))
    )
    is_cert_anomaly = (
        signals["unusual_lifetime"]
        | signals["early_replacement"]
        | signals["older_certificate"]
    )
    is_interception = (
        signals["new_issuer"] & is_rare_issuer & (F.array_size(active_signals) > 1)
    )
    suspicion = F.when(is_interception, "interception").when(
        is_cert_anomaly, "wrong_deployment"
    )
    histories = valid_checks.repartition(
        estimate_task_count(checks.sparkSession, metrics["rows"]), "endpoint_id"
    )
    candidates = _with_baseline_deviations(histories).filter(
        (F.col("history") >= min_history) & (signals["new_issuer"] | is_cert_anomaly)
    )
    return (
        skew_join_with_counts(
            candidates,
            materialize(issuer_counts, "issuer-reach"),
            ["issuer"],
            "issuer_endpoints",
        )
        .filter(suspicion.isNotNull())
        .select(
            "run_id",
            "endpoint_id",
            "hostname",
            "port",
            "observed_at",
            suspicion.alias("suspicion"),
            F.array_join(active_signals, ",").alias("signals"),
            "cert_issuer",
            "issuer_endpoints",
            "usual_issuer",
            F.round(F.exp("lifetime"), 1).alias("lifetime_days"),
            F.round(F.exp("usual_lifetime"), 1).alias("usual_lifetime_days"),
            "elapsed_ms",
            F.round(F.exp("usual_handshake"), 1).alias("usual_elapsed_ms"),
        )
    )


def _with_baseline_deviations(valid_checks: DataFrame) -> DataFrame:
    """Add each check's metrics, their historical baselines and their z-scores."""
    timeline = endpoint_timeline_window()
    preceding = preceding_checks_window()
    issuer_window = Window.partitionBy("endpoint_id", "issuer").orderBy(*CHECK_ORDER)

    cert = F.struct("cert_issuer", "not_before_s", "not_after_s")
    previous_cert = F.col("previous")
    age_s = F.unix_seconds("observed_at") - previous_cert["not_before_s"]
    elapsed_fraction = F.least(age_s / _lifetime_s(previous_cert), F.lit(1.0))
    # Apply the issuer window first so that all timeline windows share a single sort.
    ranked = valid_checks.withColumn(
        "issuer_seen", F.row_number().over(issuer_window) - 1
    )
    check_metrics = ranked.withColumn(
        "previous", F.lag(cert).over(timeline)
    ).withColumns(
        {
            "replaced": previous_cert != cert,
            "lifetime": F.log(_lifetime_s(cert) / SECONDS_PER_DAY),
            "rhythm": F.when(previous_cert != cert, elapsed_fraction),
            "handshake": F.log("elapsed_ms"),
        }
    )

    def baseline_mean(metric: str) -> Column:
        return F.avg(metric).over(preceding)

    def z_score(metric: str, mean: Column, min_stddev: float) -> Column:
        stddev = F.greatest(F.stddev(metric).over(preceding), F.lit(min_stddev))
        return (F.col(metric) - mean) / stddev

    mean_renewal_fraction = F.coalesce(
        baseline_mean("rhythm"), F.lit(_DEFAULT_RENEWAL_FRACTION)
    )
    return check_metrics.withColumns(
        {
            "history": F.count("*").over(preceding),
            "usual_issuer": F.max_by("cert_issuer", "issuer_seen").over(preceding),
            "usual_lifetime": baseline_mean("lifetime"),
            "usual_handshake": baseline_mean("handshake"),
            "lifetime_z": z_score(
                "lifetime", baseline_mean("lifetime"), _MIN_LIFETIME_SPREAD
            ),
            "rhythm_z": z_score("rhythm", mean_renewal_fraction, _MIN_RENEWAL_SPREAD),
            "handshake_z": z_score(
                "handshake", baseline_mean("handshake"), _MIN_HANDSHAKE_SPREAD
            ),
        }
    )


def _lifetime_s(cert: Column) -> Column:
    return F.greatest(cert["not_after_s"] - cert["not_before_s"], F.lit(1))
