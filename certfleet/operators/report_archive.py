"""Date-partitioned archive holding one report per calendar day."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.times import parse_utc_time, utc_day
from certfleet.operators.reports import (
    SECTIONS,
    build_report_rows,
    build_section_headings,
    compute_summary_counts,
)
from certfleet.operators.skew import first_per_group
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize

_ROWS_SCHEMA = """
    report_date date, section_no int, title string, hostname string, port int, cert_issuer string,
    valid_to string, days_to_expiry int, error_message string
"""
_HEADINGS_SCHEMA = """
    report_date date, section_no int, title string, n bigint, heading string, empty_note string
"""

# Human-readable column headers for the CSV export.
_COLUMN_LABELS = {
    "hostname": "Hostname",
    "port": "Port",
    "cert_issuer": "Issuer",
    "valid_to": "Expiry Date",
    "days_to_expiry": "Days Left",
    "error_message": "Error Message",
}


class ReportArchive:
    """Stores report rows under ``rows/`` and section headings under ``headings/``.

    Both are partitioned as ``report_date=yyyy-MM-dd``. Publishing a day overwrites only that day's
    partitions, and does so even if the new report has no findings.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._rows = ParquetTable(spark, f"{path}/rows", _ROWS_SCHEMA, "report_date")
        self._headings = ParquetTable(
            spark, f"{path}/headings", _HEADINGS_SCHEMA, "report_date"
        )

    def rows(self) -> DataFrame:
        """Read the report rows for all days."""
        return self._rows.read()

    def headings(self) -> DataFrame:
        """Read the three section headings for each day, with their counts."""
        return self._headings.read()

    def location(self, report_date: date, csv: bool = False) -> str:
        """Return the path to a day's report rows, or to their CSV export if ``csv`` is set."""
        return (
            f"{self._path}/csv/{report_date}"
            if csv
            else self._rows.subfolder(report_date)
        )

    def publish(self, results: DataFrame, report_date: date) -> None:
        """Publish one run's results as the report for ``report_date``."""
        self._rows.replace_partition(report_date, build_report_rows(results))
        self._headings.replace_partition(
            report_date, build_section_headings(compute_summary_counts(results))
        )

    def publish_csv(self, results: DataFrame, report_date: date) -> None:
        """Export a day's report as human-readable CSV, with one folder per section.

        Rows are sorted by expiry date and address, so the first file holds the most urgent.
        """
        output_dir = self.location(report_date, csv=True)
        for section in SECTIONS:
            section_rows = section.results(results).orderBy(
                "valid_to", "hostname", "port"
            )
            columns = [
                _escape_formula(F.col(name)).alias(_COLUMN_LABELS[name])
                for name in section.columns
            ]
            section_rows.select(columns).write.csv(
                f"{output_dir}/{section.bucket}",
                mode="overwrite",
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )

    def publish_runs(self, results: DataFrame) -> None:
        """Publish every run in a results table, skipping rows without a valid ``run_date``.

        Equivalent to publishing the runs one by one in chronological order. Since later runs would
        overwrite earlier ones, only each day's last run is written, all in a single pass.
        """
        self._publish_counted(results, _summarize_last_run_per_day(results))

    def publish_days(self, results: DataFrame, daily_runs: DataFrame) -> None:
        """Publish each run in ``daily_runs`` under its ``report_date``, even with no results."""
        counts = compute_summary_counts(results, by=["run_date"])
        daily_counts = daily_runs.select("run_date", "report_date").join(
            counts, "run_date", "left"
        )
        self._publish_counted(results, daily_counts.fillna(0))

    def _publish_counted(self, results: DataFrame, daily_counts: DataFrame) -> None:
        daily_counts = materialize(daily_counts, "report-days")
        # Safe to broadcast: at most one small row per calendar day.
        date_lookup = F.broadcast(daily_counts.select("run_date", "report_date"))
        report_rows = build_report_rows(
            results.join(date_lookup, "run_date"), keep=["report_date"]
        )
        self._rows.replace_partitions(report_rows)

        finding_count = sum(F.col(section.count_column) for section in SECTIONS)
        for (empty_report_date,) in (
            daily_counts.filter(finding_count == 0).select("report_date").collect()
        ):
            if self._rows.has_partition(empty_report_date):
                self._rows.replace_partition(empty_report_date, report_rows.limit(0))
        self._headings.replace_partitions(
            build_section_headings(daily_counts, keep=["report_date"])
        )


def _escape_formula(value: Column) -> Column:
    """Cast to string and escape against CSV formula injection, since some values are untrusted."""
    return F.regexp_replace(value.cast("string"), r"\A(?=[-+=@\t\r])", "'")


def _summarize_last_run_per_day(results: DataFrame) -> DataFrame:
    """Return the ``run_date`` and summary counts of the last run for each ``report_date``."""
    run_summaries = (
        compute_summary_counts(results, by=["run_date"])
        .withColumn("report_date", utc_day(parse_utc_time(F.col("run_date"))))
        .filter(F.col("report_date").isNotNull())
    )
    return first_per_group(run_summaries, ["report_date"], [F.desc("run_date")])
