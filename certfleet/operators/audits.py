"""Certificate audits for risks that a successful TLS handshake does not reveal."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.hostnames import (
    covering_wildcard,
    normalize_dns_name,
    is_valid_hostname,
)
from certfleet.functions.times import SECONDS_PER_DAY, utc_date_text
from certfleet.operators.host_list import normalize_addresses
from certfleet.operators.inventory import CERTIFICATE_KEY, get_certificate_observations
from certfleet.operators.verdicts import get_latest_checks
from certfleet.sources.workspace import materialize


def find_policy_violations(
    checks: DataFrame, hosts: DataFrame, max_lifetime_days: int = 398
) -> DataFrame:
    """Return policy violations in each listed endpoint's latest certificate, with ``last_seen``.

    The probe client may accept certificates that browsers reject: ``not_yet_valid``,
    ``too_long_lived``, ``self_issued``, ``no_alt_names`` (no subject alternative names) and
    ``host_not_covered`` (no subject alternative name matches the host).
    """
    lifetime_s = F.col("not_after_s") - F.col("not_before_s")
    has_alt_names = F.coalesce(F.array_size("alt_names"), F.lit(0)) > 0
    rules = {
        "not_yet_valid": F.unix_seconds("observed_at") < F.col("not_before_s"),
        "too_long_lived": lifetime_s > max_lifetime_days * SECONDS_PER_DAY,
        "self_issued": F.col("issuer") == F.col("subject"),
        "no_alt_names": ~has_alt_names,
        "host_not_covered": has_alt_names & ~_covers_own_host(),
    }
    violations = F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in rules.items()))
    )
    return _get_latest_checks(checks.filter("is_valid"), hosts).select(
        "endpoint_id",
        F.explode(violations).alias("violation"),
        "hostname",
        "port",
        *CERTIFICATE_KEY,
        "valid_from",
        "valid_to",
        F.col("observed_at").alias("last_seen"),
    )


def find_unmonitored_names(checks: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return hostnames on listed endpoints' last known certificates that are not in the host list.

    Each name was explicitly requested, so it is probably in use and could expire unnoticed.
    """
    normalized_names = normalize_addresses(hosts).select(
        F.col("clean_hostname").alias("hostname")
    )
    # Materialize, or Spark pushes the hostname filter to this side and normalizes each name again.
    monitored_names = materialize(normalized_names.distinct(), "listed-names")
    return (
        _get_latest_checks(get_certificate_observations(checks), hosts)
        .groupBy(*CERTIFICATE_KEY, "not_after_s", "alt_names")
        .agg(F.max("observed_at").alias("last_seen"))
        .withColumn("name", F.explode("alt_names"))
        .groupBy(normalize_dns_name(F.col("name")).alias("hostname"))
        .agg(
            F.count_distinct(*CERTIFICATE_KEY).alias("certificates"),
            utc_date_text(F.min("not_after_s")).alias("earliest_valid_to"),
            F.max("last_seen").alias("last_seen"),
        )
        .filter(is_valid_hostname(F.col("hostname")))
        .join(monitored_names, "hostname", "left_anti")
    )


def _get_latest_checks(checks: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the latest of the given checks for each listed endpoint, across all runs."""
    return get_latest_checks(checks).join(hosts, "endpoint_id", "left_semi")


def _covers_own_host() -> Column:
    host = normalize_dns_name(F.col("hostname"))
    alt_names = F.transform("alt_names", lambda name: F.lower(name))
    return F.arrays_overlap(
        alt_names, F.array(host, covering_wildcard(host))
    ).eqNullSafe(True)
