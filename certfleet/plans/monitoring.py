"""Jobs that probe the host list. All but ``probe_endpoints_live`` use the recorded network."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.monitor import Monitor, read_hosts
from certfleet.operators.probing import LiveNetwork, Network, RecordedNetwork
from certfleet.operators.verdicts import VERDICT_COLUMNS, grade_attempts
from certfleet.plans.defaults import AS_OF
from certfleet.settings import MonitorSettings
from certfleet.sources.fleet import Fleet
from certfleet.sources.workspace import new_scratch_path


def monitor_run(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Probe all hosts, overwrite the results table, then publish and return the daily report."""
    fleet = Fleet(spark, data_dir)
    monitor = _create_monitor(
        fleet, RecordedNetwork(fleet.replies(), now), output_dir, expiry_threshold
    )
    return monitor.run(now).rows


def snapshot_results(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Probe all hosts and overwrite the results table with one timestamped verdict per row."""
    fleet = Fleet(spark, data_dir)
    monitor = _create_monitor(
        fleet, RecordedNetwork(fleet.replies(), now), output_dir, expiry_threshold
    )
    return monitor.take_snapshot(now)


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Resume the latest interrupted run, probing only endpoints without a final result."""
    fleet = Fleet(spark, data_dir)
    monitor = _create_monitor(
        fleet, RecordedNetwork(fleet.replies(), now), output_dir, expiry_threshold
    )
    return monitor.resume(fleet.runs(), fleet.attempts(), now)


def scan_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw hostnames and ports a run would probe, including nulls and duplicates."""
    return read_hosts(spark, Fleet(spark, data_dir).path("host_list")).select(
        "hostname", "port"
    )


def probe_endpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Probe every listed endpoint with one retry and log each attempt's validity dates or error."""
    fleet = Fleet(spark, data_dir)
    attempts = _create_monitor(
        fleet, RecordedNetwork(fleet.replies(), now), output_dir
    ).probe(now)
    return attempts.select(
        "endpoint_id", "attempt", "hostname", "port", "not_before", "not_after", "error"
    )


def probe_endpoints_live(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    network: Network | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Fetch every listed endpoint's certificate over live TLS; log and grade each attempt."""
    fleet = Fleet(spark, data_dir)
    monitor = _create_monitor(
        fleet, network or LiveNetwork(), output_dir, expiry_threshold
    )
    graded_attempts = grade_attempts(
        monitor.probe(datetime.now(timezone.utc)), expiry_threshold
    )
    return graded_attempts.select(
        "endpoint_id",
        "attempt",
        "hostname",
        "port",
        "observed_at",
        "elapsed_ms",
        "serial_number",
        *VERDICT_COLUMNS,
    )


def _create_monitor(
    fleet: Fleet,
    network: Network,
    output_dir: str | None,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> Monitor:
    base_dir = output_dir or new_scratch_path(fleet.spark, "monitor")
    settings = MonitorSettings.in_folder(
        fleet.path("host_list"), base_dir, expiry_threshold
    )
    return Monitor(fleet.spark, settings, network)
