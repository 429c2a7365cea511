"""Jobs for certificate inventory, renewals and trust chains."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.functions.times import as_utc
from certfleet.operators import audits, inventory, renewals, trust
from certfleet.plans.defaults import AS_OF
from certfleet.plans.inputs import (
    load_all_checks,
    latest_run_checks,
    load_successful_checks,
)
from certfleet.sources.fleet import Fleet


def certificate_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed certificate, with when and how widely it was served."""
    return inventory.build_certificate_inventory(
        load_successful_checks(Fleet(spark, data_dir))
    )


def expired_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each expired check's issuer and expiry date from earlier successful checks."""
    return inventory.find_last_known_certificates(
        load_all_checks(Fleet(spark, data_dir))
    )


def partial_rollouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find endpoints serving an old certificate while others have a newer one for that subject."""
    return inventory.find_partial_rollouts(
        load_successful_checks(Fleet(spark, data_dir))
    )


def expiry_calendar(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Compute the daily renewal workload for the next 90 days."""
    fleet = Fleet(spark, data_dir)
    return inventory.build_expiry_calendar(
        load_successful_checks(fleet), fleet.hosts(), as_utc(now).date()
    )


def issuer_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Compute how much of the fleet depends on each issuer, per run."""
    checks = load_successful_checks(Fleet(spark, data_dir), expiry_threshold)
    return inventory.compute_issuer_exposure(checks)


def renewal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List certificate replacements and how long before expiry each was observed."""
    return renewals.find_renewal_events(load_successful_checks(Fleet(spark, data_dir)))


def certificate_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each certificate through its renewals to its earliest known predecessor."""
    return renewals.build_certificate_lineage(
        load_successful_checks(Fleet(spark, data_dir))
    )


def renewal_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hostnames that share certificates, directly or transitively, for joint renewal."""
    return renewals.find_renewal_groups(load_successful_checks(Fleet(spark, data_dir)))


def renewal_priorities(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """The hundred expiring or expired certificates that the most endpoints depend on."""
    fleet = Fleet(spark, data_dir)
    return renewals.rank_renewal_priorities(
        latest_run_checks(fleet, expiry_threshold), fleet.hosts()
    )


def replacement_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Find healthy certificates that cover the hostnames of endpoints needing a replacement."""
    checks = latest_run_checks(Fleet(spark, data_dir), expiry_threshold)
    return renewals.find_replacement_candidates(checks)


def policy_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served certificates that passed the probe but may be rejected by browsers."""
    fleet = Fleet(spark, data_dir)
    return audits.find_policy_violations(load_successful_checks(fleet), fleet.hosts())


def trust_chain_expiry(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """Check whether each served certificate chains to a trusted CA, and when that trust expires."""
    fleet = Fleet(spark, data_dir)
    return trust.compute_trust_chain_expiry(
        latest_run_checks(fleet), fleet.ca_certs(), now
    )


def ca_blast_radius(
    spark: SparkSession, data_dir: str, *, now: datetime = AS_OF
) -> DataFrame:
    """For each CA certificate, report the endpoints that have no trusted chain without it."""
    fleet = Fleet(spark, data_dir)
    return trust.compute_ca_blast_radius(
        latest_run_checks(fleet), fleet.ca_certs(), now
    )
