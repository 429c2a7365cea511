"""Table maintenance: attempt log compaction and legacy result migration."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.failures import standard_status
from certfleet.functions.times import parse_date, parse_utc_time, utc_day
from certfleet.functions.vocabulary import CERT_OK, FAILURE_COLUMNS, NOT_AVAILABLE
from certfleet.operators.skew import first_per_group, get_rows_per_task
from certfleet.sources import schemas
from certfleet.sources.tables import ParquetTable, column_names
from certfleet.sources.workspace import materialize_with_metrics

_TYPED_RESULTS_SCHEMA = """
    hostname string, port int, is_valid boolean, cert_issuer string, cert_subject string,
    valid_from date, valid_to date, days_to_expiry int, cert_status string, issue_category string,
    error_message string, alert_type string, run_at timestamp
"""


def compact_attempt_log(attempts: DataFrame, path: str) -> DataFrame:
    """Write deduplicated attempts partitioned by UTC observation date, and return daily counts.

    Only the date partitions in ``attempts`` are overwritten, each in full, so pass complete days.
    """
    schema = f"{schemas.PROBE_ATTEMPTS}, observed_date date"
    table = ParquetTable(attempts.sparkSession, path, schema, "observed_date")
    day = utc_day("observed_at").alias("observed_date")
    # Derive each day's file count from its row count. File IDs are sequential across days so each
    # file gets its own task; hash partitioning would assign several files to the same task.
    num_files = F.ceil(F.col("raw_rows") / get_rows_per_task(attempts.sparkSession))
    first_file_id = F.sum(num_files).over(Window.orderBy("observed_date")) - num_files
    raw_counts = attempts.groupBy(day).agg(F.count("*").alias("raw_rows"))
    daily_counts, metrics = materialize_with_metrics(
        raw_counts.withColumn("first_file", first_file_id),
        "rows-per-day",
        files=F.sum(num_files),
    )
    file_id = F.col("first_file") + F.pmod(F.xxhash64("attempt_id"), num_files)
    partitioned = (
        attempts.select("*", day)
        .join(F.broadcast(daily_counts), "observed_date")
        .withColumn("file", file_id.cast("int"))
        .repartitionById(metrics["files"] or 1, "file")
    )
    # Duplicates share a date and file ID, so deduplication needs no extra shuffle.
    table.replace_partitions(
        first_per_group(
            partitioned, ["observed_date", "file", "attempt_id"], ["logged_at"]
        )
    )

    probe_count = F.count_distinct("run_id", "endpoint_id", "attempt")
    stored_counts = (
        table.read()
        .groupBy("observed_date")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(utc_day("logged_at") > F.col("observed_date")).alias(
                "late_attempts"
            ),
            (F.count("*") - probe_count).alias("repeated_probes"),
        )
    )
    return F.broadcast(daily_counts.drop("first_file")).join(
        stored_counts, "observed_date"
    )


def count_status_variants(results: DataFrame) -> DataFrame:
    """Count rows per stored status value and map each value to its standard status."""
    stored_status = F.col("stored_status")
    return (
        results.groupBy(F.col("cert_status").alias("stored_status"))
        .agg(F.count("*").alias("n"))
        .select(stored_status, standard_status(stored_status).alias("cert_status"), "n")
    )


def result_validation_error() -> Column:
    """Return the first validation error for a stored result, or null if there is none."""

    def is_invalid_date(name: str) -> Column:
        return (F.col(name) != NOT_AVAILABLE) & parse_date(F.col(name)).isNull()

    category = F.col("issue_category")
    return (
        F.when(parse_utc_time(F.col("run_date")).isNull(), "bad_run_date")
        .when(is_invalid_date("valid_from") | is_invalid_date("valid_to"), "bad_date")
        .when(
            category.isNull() | ~category.isin(CERT_OK, *FAILURE_COLUMNS),
            "bad_category",
        )
        .when(~F.col("is_valid").eqNullSafe(category == CERT_OK), "contradiction")
    )


def to_typed_results(results: DataFrame) -> DataFrame:
    """Parse dates, replace placeholders with nulls and standardize statuses in stored results."""
    return results.withColumns(
        {
            "cert_issuer": F.nullif("cert_issuer", F.lit(NOT_AVAILABLE)),
            "cert_subject": F.nullif("cert_subject", F.lit(NOT_AVAILABLE)),
            "valid_from": parse_date(F.col("valid_from")),
            "valid_to": parse_date(F.col("valid_to")),
            "cert_status": standard_status(F.col("cert_status")),
            "error_message": F.nullif("error_message", F.lit("")),
            "run_date": parse_utc_time(F.col("run_date")),
        }
    ).withColumnRenamed("run_date", "run_at")


def migrate_results(results: DataFrame, path: str) -> DataFrame:
    """Migrate valid results to a typed table under ``results/``, partitioned by day.

    Invalid rows go to ``quarantine/`` with their original values. Returns the typed union of both
    tables as written, with any validation error in ``problem``.
    """
    spark = results.sparkSession
    target = ParquetTable(
        spark, f"{path}/results", f"{_TYPED_RESULTS_SCHEMA}, run_day date", "run_day"
    )
    quarantine = ParquetTable(
        spark, f"{path}/quarantine", f"{schemas.RESULTS}, problem string"
    )

    validated = results.withColumn("problem", result_validation_error())
    typed = to_typed_results(validated.filter(F.col("problem").isNull()))
    target.replace(typed.withColumn("run_day", utc_day("run_at")))
    quarantine.replace(validated.filter(F.col("problem").isNotNull()))

    combined = target.read().unionByName(
        to_typed_results(quarantine.read()), allowMissingColumns=True
    )
    return combined.select(*column_names(_TYPED_RESULTS_SCHEMA), "problem")
