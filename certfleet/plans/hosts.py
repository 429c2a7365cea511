"""Jobs that maintain the host list and plan the next probe run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators import (
    audits,
    dns,
    endpoint_ids,
    history,
    host_list,
    scheduling,
    typos,
)
from certfleet.operators.verdicts import grade_attempts
from certfleet.plans.defaults import AS_OF
from certfleet.plans.inputs import load_all_checks, load_successful_checks
from certfleet.sources.fleet import Fleet
from certfleet.sources.tables import replace_table
from certfleet.sources.workspace import new_scratch_path


def validate_hostnames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each hostname in the host list is well-formed."""
    return host_list.audit_hostnames(Fleet(spark, data_dir).hosts())


def clean_host_list(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a cleaned, deduplicated host list, quarantine bad rows and return per-row outcomes."""
    base_dir = output_dir or new_scratch_path(spark, "clean-hosts")
    classified_hosts = host_list.classify_hosts(Fleet(spark, data_dir).hosts())
    replace_table(host_list.get_clean_hosts(classified_hosts), f"{base_dir}/hosts")
    replace_table(
        host_list.get_rejected_hosts(classified_hosts), f"{base_dir}/quarantine"
    )
    return classified_hosts.select(
        "endpoint_id", "clean_hostname", "clean_port", "outcome", "kept_id"
    )


def apply_host_changes(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge change feed upserts and deletes into a stored copy of the host list and return it."""
    fleet = Fleet(spark, data_dir)
    store = host_list.HostListStore(
        spark, output_dir or new_scratch_path(spark, "host-list")
    )
    store.load(fleet.hosts())
    store.apply(fleet.host_changes())
    return store.read()


def assign_endpoint_ids(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign stable IDs to the addresses in every archived run and the current host list."""
    fleet = Fleet(spark, data_dir)
    snapshots = endpoint_ids.build_host_snapshots(fleet.result_archive(), fleet.hosts())
    return endpoint_ids.write_snapshots_with_ids(
        snapshots, output_dir or new_scratch_path(spark, "host-ids")
    )


def hostname_typo_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest working hostnames that are one edit away from names that never resolved."""
    return typos.suggest_typo_corrections(
        grade_attempts(Fleet(spark, data_dir).attempts())
    )


def resolve_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed hostname's DNS aliases to addresses, flagging dangling ones and loops."""
    fleet = Fleet(spark, data_dir)
    return dns.resolve_aliases(fleet.hosts(), fleet.dns_records())


def dead_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed endpoints unreachable or unresolvable for at least their last five checks."""
    fleet = Fleet(spark, data_dir)
    return history.find_dead_endpoints(load_all_checks(fleet), fleet.hosts())


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed endpoints skipped by finished runs, and probed endpoints not in the host list."""
    fleet = Fleet(spark, data_dir)
    return scheduling.find_coverage_gaps(fleet.hosts(), fleet.runs(), fleet.attempts())


def unmonitored_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names on the fleet's certificates that are missing from the monitored host list."""
    fleet = Fleet(spark, data_dir)
    return audits.find_unmonitored_names(load_successful_checks(fleet), fleet.hosts())


def endpoints_due(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
) -> DataFrame:
    """Find endpoints due for a probe: never checked, failed, expiring or stale."""
    fleet = Fleet(spark, data_dir)
    return scheduling.endpoints_due(
        fleet.hosts(), load_all_checks(fleet, expiry_threshold), now
    )


def plan_probe_batches(
    spark: SparkSession, data_dir: str, *, batches: int = 32
) -> DataFrame:
    """Split the host list into batches balanced by expected wait time."""
    fleet = Fleet(spark, data_dir)
    return scheduling.plan_probe_batches(fleet.hosts(), fleet.attempts(), batches)
