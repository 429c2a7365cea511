"""End-to-end monitoring pipeline: probe, save, assess, replace the results and report."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.times import as_utc, timestamp_lit
from certfleet.operators import reports, verdicts
from certfleet.operators.endpoint_ids import EndpointRegistry
from certfleet.operators.probing import MAX_ATTEMPTS, LiveNetwork, Network
from certfleet.operators.report_archive import ReportArchive
from certfleet.operators.runs import get_latest_run, get_stopped_runs
from certfleet.settings import MonitorSettings
from certfleet.sources.probe_log import ProbeLog
from certfleet.sources.tables import load_table, swap_table
from certfleet.sources.workspace import materialize


@dataclass(frozen=True)
class Report:
    """The outcome of a run. All properties read the saved results and never trigger new probes."""

    results: DataFrame
    location: str

    @property
    def buckets(self) -> reports.Buckets:
        """The expired, expiring and invalid results."""
        return reports.split_buckets(self.results)

    @property
    def summary(self) -> DataFrame:
        """A single row with the count for each bucket."""
        return reports.compute_summary_counts(self.results)

    @property
    def headings(self) -> DataFrame:
        """The three section headings."""
        return reports.build_section_headings(self.summary)

    @property
    def rows(self) -> DataFrame:
        """The detail rows of all three sections."""
        return reports.build_report_rows(self.results)


def read_hosts(
    spark: SparkSession, table: str, table_format: str = "parquet"
) -> DataFrame:
    """Read a host table's addresses, and endpoint ids if present, keeping nulls and duplicates."""
    hosts = load_table(spark, table, table_format)
    id_columns = (
        [F.col("endpoint_id").cast("long")] if "endpoint_id" in hosts.columns else []
    )
    return hosts.select(
        *id_columns, "hostname", F.col("port").try_cast("int").alias("port")
    )


class Monitor:
    """Monitors the endpoints in a host table, using the live network by default.

    A run is marked finished only after all its output is persisted. If it is interrupted at any
    earlier point, the previous results stay readable and ``resume`` completes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: MonitorSettings,
        network: Network | None = None,
    ):
        self._spark = spark
        self._settings = settings
        self._network = network or LiveNetwork()
        self.log = ProbeLog(spark, settings.log_dir)
        self.reports = ReportArchive(spark, settings.report_dir)

    def run(self, run_at: datetime | None = None) -> Report:
        """Probe every endpoint, replace the results table and publish the daily report."""
        run_at = run_at or datetime.now(timezone.utc)
        with self._new_run(run_at) as attempts:
            self._replace_results(self._assess(attempts), run_at)
            return self.publish(run_at)

    def probe(self, run_at: datetime) -> DataFrame:
        """Probe every endpoint and return the logged attempts."""
        with self._new_run(run_at) as attempts:
            return attempts

    def take_snapshot(self, run_at: datetime) -> DataFrame:
        """Probe every endpoint, replace the results table and return the reloaded table."""
        with self._new_run(run_at) as attempts:
            return self._replace_results(self._assess(attempts), run_at)

    def report(self, run_at: datetime) -> Report:
        """Return the latest run's results and the report location for ``run_at``'s UTC date."""
        results = load_table(
            self._spark, self._settings.results_table, self._settings.table_format
        )
        location = self.reports.location(
            as_utc(run_at).date(), self._settings.csv_report
        )
        return Report(reports.filter_latest_run(results), location)

    def publish(self, run_at: datetime) -> Report:
        """Publish the latest run in the results table as the report for ``run_at``'s UTC date."""
        report = self.report(run_at)
        report_date = as_utc(run_at).date()
        self.reports.publish(report.results, report_date)
        if self._settings.csv_report:
            self.reports.publish_csv(report.results, report_date)
        return report

    def resume(
        self, runs: DataFrame, attempts: DataFrame, run_at: datetime
    ) -> DataFrame:
        """Resume the latest stopped run, given the runs and attempts from this log or another.

        Replaces the results and publishes the report, as ``run`` does. Returns each listed
        endpoint's verdict and its ``origin``: ``kept`` if the run had already completed the
        endpoint, otherwise ``probed``. New attempts are appended to the same run's log, so an
        interrupted resume can be resumed again. This is a no-op if there is no stopped run.
        """
        hosts = self._hosts()
        latest_stopped = get_latest_run(get_stopped_runs(runs))
        stopped_run = latest_stopped.select(
            "run_id", F.unix_micros("started_at")
        ).first()
        if stopped_run is None:
            return self._verdicts(hosts, attempts, last_kept_id=0).limit(0)
        run_id, started_micros = stopped_run

        self.log.adopt(attempts, run_id)
        prior_attempts = self.log.attempts(run_id)
        last_kept_id = self.log.highest_id()
        pending = hosts.join(
            _get_completed_endpoints(prior_attempts), "endpoint_id", "left_anti"
        )
        self._probe_in_waves(materialize(pending, "unsettled-hosts"), run_id)

        # Materialize every verdict before replacing the previous results.
        all_verdicts = self._verdicts(hosts, self.log.attempts(run_id), last_kept_id)
        all_verdicts = materialize(all_verdicts, "resumed-run")
        self._replace_results(all_verdicts, run_at)
        self.publish(run_at)
        self._mark_run(run_id, F.timestamp_micros(F.lit(started_micros)), finished=True)
        return all_verdicts

    @contextmanager
    def _new_run(self, run_at: datetime) -> Iterator[DataFrame]:
        """Start a run, probe every endpoint and yield the attempts.

        The run id is its Unix timestamp. It is marked finished only if the ``with`` block succeeds.
        """
        run_id = int(as_utc(run_at).timestamp())
        hosts = self._hosts()
        self._mark_run(run_id, timestamp_lit(run_at), finished=False)
        yield self._probe_in_waves(hosts, run_id)
        self._mark_run(run_id, timestamp_lit(run_at), finished=True)

    def _hosts(self) -> DataFrame:
        """Load the host table, assigning stable ids from the log's registry if it has none."""
        hosts = read_hosts(
            self._spark, self._settings.hosts_table, self._settings.table_format
        )
        if "endpoint_id" in hosts.columns:
            return hosts
        registry = EndpointRegistry(
            self._spark, f"{self._settings.log_dir}/endpoint_ids"
        )
        return materialize(registry.identify(hosts), "identified-hosts")

    def _probe_in_waves(self, hosts: DataFrame, run_id: int) -> DataFrame:
        waves = _split_into_waves(hosts, self._settings.waves)
        return self.log.record(map(self._network.probe, waves), run_id)

    def _assess(self, attempts: DataFrame) -> DataFrame:
        return verdicts.assess(attempts, self._settings.expiry_threshold)

    def _mark_run(self, run_id: int, started_at: Column, finished: bool) -> None:
        settings_json = json.dumps(
            {"expiry_threshold": self._settings.expiry_threshold}
        )
        self.log.mark_run(run_id, started_at, settings_json, finished)

    def _verdicts(
        self, hosts: DataFrame, attempts: DataFrame, last_kept_id: int
    ) -> DataFrame:
        """Return each endpoint's verdict and its origin.

        A new probe ends in a success or a second attempt, so it supersedes an incomplete one.
        """
        checks = self._assess(attempts)
        origin = F.when(F.col("attempt_id") <= last_kept_id, "kept").otherwise("probed")
        outcomes = checks.select(
            "endpoint_id", origin.alias("origin"), *verdicts.VERDICT_COLUMNS
        )
        return hosts.join(outcomes, "endpoint_id")

    def _replace_results(self, checks: DataFrame, run_at: datetime) -> DataFrame:
        results = verdicts.stamp_run(verdicts.to_result_rows(checks), run_at)
        return swap_table(
            results, self._settings.results_table, self._settings.table_format
        )


def _split_into_waves(hosts: DataFrame, num_waves: int) -> list[DataFrame]:
    """Hash-partition the endpoints into disjoint batches of roughly equal size."""
    if num_waves == 1:
        return [hosts]
    wave_id = F.pmod(F.xxhash64("endpoint_id"), num_waves)
    return [hosts.filter(wave_id == i) for i in range(num_waves)]


def _get_completed_endpoints(attempts: DataFrame) -> DataFrame:
    """Return the endpoints that succeeded or exhausted their retries."""
    is_terminal = F.col("is_valid") | (F.col("attempt") >= MAX_ATTEMPTS)
    return (
        verdicts.with_validity(attempts)
        .filter(is_terminal)
        .select("endpoint_id")
        .distinct()
    )
