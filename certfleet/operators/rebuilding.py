"""Rebuild the results table and the daily reports from the log, without probing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.functions.times import utc_day, format_utc_timestamp
from certfleet.operators.report_archive import ReportArchive
from certfleet.operators.runs import RUN_ORDER, get_finished_runs, get_latest_run
from certfleet.operators.skew import first_per_group
from certfleet.operators.verdicts import assess
from certfleet.settings import MonitorSettings
from certfleet.sources import schemas
from certfleet.sources.tables import ParquetTable, column_names, swap_table
from certfleet.sources.workspace import materialize

_PUBLISHED_RUNS_SCHEMA = (
    "run_id bigint, report_date date, run_date string, expiry_threshold double"
)


def rebuild(
    runs: DataFrame, attempts: DataFrame, settings: MonitorSettings
) -> DataFrame:
    """Reassess and republish each day's last finished run using the configured expiry threshold.

    The latest run atomically replaces the results table. Runs are recorded under ``published`` in
    the report folder only after all other writes succeed, and rerunning after a failure completes
    the rebuild. Returns the rebuilt report rows, read back from storage, each with its
    ``run_date``. Nothing is overwritten if there are no finished runs.
    """
    spark = runs.sparkSession
    threshold = settings.expiry_threshold
    archive = ReportArchive(spark, settings.report_dir)
    finished_runs = get_finished_runs(runs).withColumns(
        {
            "report_date": utc_day("started_at"),
            "run_date": format_utc_timestamp(F.col("started_at")),
        }
    )
    last_run_per_day = first_per_group(
        finished_runs, ["report_date"], [F.desc(name) for name in RUN_ORDER]
    )
    # Safe to broadcast: at most one small row per calendar day.
    daily_runs = materialize(
        last_run_per_day.select(*RUN_ORDER, "report_date", "run_date"), "rebuilt-days"
    )

    if latest_run := get_latest_run(daily_runs).select("run_date").first():
        checks = assess(attempts.join(F.broadcast(daily_runs), "run_id"), threshold)
        results = materialize(
            checks.select(column_names(schemas.RESULTS)), "rebuilt-results"
        )
        latest_results = results.filter(F.col("run_date") == latest_run.run_date)
        swap_table(latest_results, settings.results_table, settings.table_format)
        archive.publish_days(results, daily_runs)
        published_table = ParquetTable(
            spark, f"{settings.report_dir}/published", _PUBLISHED_RUNS_SCHEMA
        )
        published_table.replace(
            daily_runs.withColumn("expiry_threshold", F.lit(float(threshold)))
        )

    report_rows = archive.rows()
    return report_rows.join(F.broadcast(daily_runs), "report_date").select(
        "report_date", "run_date", *report_rows.drop("report_date").columns
    )
