"""Jobs that build all or part of the report. Most read the latest run in the result archive."""

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators import ownership, reports
from certfleet.operators.rebuilding import rebuild
from certfleet.operators.report_archive import ReportArchive
from certfleet.plans.inputs import load_all_checks, latest_run_checks
from certfleet.settings import MonitorSettings
from certfleet.sources.fleet import Fleet
from certfleet.sources.workspace import new_scratch_path


def scan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived results unmodified."""
    return Fleet(spark, data_dir).result_archive()


def lower_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all archived results with lowercase statuses."""
    return reports.lowercase_status(scan_results(spark, data_dir))


def latest_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date of the latest archived run."""
    return reports.get_latest_run_date(scan_results(spark, data_dir))


def latest_run_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the latest archived run."""
    return reports.filter_latest_run(scan_results(spark, data_dir))


def latest_run_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived run's expired, expiring and invalid results with bucket labels."""
    return reports.label_buckets(latest_run_rows(spark, data_dir))


def expired_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored run's results whose certificate has expired."""
    return reports.split_buckets(latest_run_rows(spark, data_dir)).expired


def expiring_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest archived run's results whose certificate is about to expire."""
    return reports.split_buckets(latest_run_rows(spark, data_dir)).expiring


def invalid_certs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest stored run's failures, other than expired certificates."""
    return reports.split_buckets(latest_run_rows(spark, data_dir)).invalid


def report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all three report sections for the latest archived run as one DataFrame."""
    return reports.build_report_rows(latest_run_rows(spark, data_dir))


def summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expired, expiring and invalid endpoints in the latest archived run."""
    return reports.compute_summary_counts(latest_run_rows(spark, data_dir))


def section_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build report section headings for the latest archived run, with a note for empty sections."""
    return reports.build_section_headings(summary_counts(spark, data_dir))


def report_export(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a report for each day's last archived run to a daily directory; return all rows."""
    archive = ReportArchive(spark, output_dir or new_scratch_path(spark, "reports"))
    archive.publish_runs(scan_results(spark, data_dir))
    return archive.rows()


def rebuild_from_log(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = 14,
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the results table and all daily reports from the log using a new threshold."""
    fleet = Fleet(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "rebuilt")
    settings = MonitorSettings.in_folder(
        fleet.path("host_list"), base_dir, expiry_threshold
    )
    return rebuild(fleet.runs(), fleet.attempts(), settings)


def expired_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the log: the latest finished run's endpoints whose certificate has expired."""
    return reports.EXPIRED_SECTION.rows(latest_run_checks(Fleet(spark, data_dir)))


def expiring_report(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Report certificates expiring within the threshold in the log's latest finished run."""
    checks = latest_run_checks(Fleet(spark, data_dir), expiry_threshold)
    return reports.EXPIRING_SECTION.rows(checks)


def invalid_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report non-expiry failures and their errors in the log's latest finished run."""
    return reports.INVALID_SECTION.rows(latest_run_checks(Fleet(spark, data_dir)))


def team_digest(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each team's findings from the latest finished run and return its ten most urgent."""
    fleet = Fleet(spark, data_dir)
    base_dir = output_dir or new_scratch_path(spark, "teams")
    findings = ownership.publish_team_findings(
        latest_run_checks(fleet, expiry_threshold),
        fleet.hosts(),
        f"{base_dir}/findings",
    )
    return ownership.build_team_digest(findings)


def team_renewal_record(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Summarize renewals, late renewals, lapses and ignored warnings per team over the full log."""
    fleet = Fleet(spark, data_dir)
    return ownership.compute_team_renewal_stats(
        load_all_checks(fleet, expiry_threshold), fleet.hosts()
    )


def domain_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Roll up the latest finished run's health by parent domain, with a fleet-wide total."""
    checks = latest_run_checks(Fleet(spark, data_dir), expiry_threshold)
    return ownership.rollup_by_domain(checks)
