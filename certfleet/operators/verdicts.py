"""Derive verdicts from connection attempts, without network access."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    validate_threshold,
    days_until_expiry,
    expiry_status,
    issuer_organization,
    parse_certificate_date,
    subject_common_name,
)
from certfleet.functions.failures import (
    failure_category,
    failure_reason,
    failure_status,
)
from certfleet.functions.reuse import built_once
from certfleet.functions.times import as_utc, utc_date_text
from certfleet.functions.vocabulary import (
    CERT_OK,
    INVALID_ALERT,
    NO_ALERT,
    NOT_AVAILABLE,
)
from certfleet.operators.skew import first_per_group

# A check is one endpoint in one run. Checks are ordered by their deciding attempt.
CHECK_KEY = ("endpoint_id", "run_id")
CHECK_ORDER = ("observed_at", "attempt_id")

VERDICT_COLUMNS = (
    "is_valid",
    "cert_issuer",
    "cert_subject",
    "valid_from",
    "valid_to",
    "days_to_expiry",
    "cert_status",
    "issue_category",
    "error_message",
    "alert_type",
)
CHECK_COLUMNS = (
    "run_id",
    "endpoint_id",
    "hostname",
    "port",
    "observed_at",
    *VERDICT_COLUMNS,
)

UNPARSEABLE_DATE = "unparseable certificate date"

# Ordered withColumns steps, so later steps can reference earlier columns without recomputing them.
_ColumnSteps = tuple[dict[str, Column], ...]


def deduplicate_attempts(attempts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per ``attempt_id``, with the given columns.

    Redelivered rows are exact duplicates, so only these columns need to be compared and shuffled.
    """
    return attempts.select("attempt_id", *columns).distinct()


def without_error(attempts: DataFrame) -> DataFrame:
    """Return the attempts that raised no exception. Their certificates may still be unparseable."""
    return attempts.filter(F.col("error").isNull())


def with_validity(attempts: DataFrame) -> DataFrame:
    """Add both validity bounds in epoch seconds, and an ``is_valid`` flag for successful attempts.

    An attempt succeeds if it raised no exception and both of its certificate's dates can be parsed.
    """
    return _apply_steps(_validity_steps(), attempts)


def grade_attempts(
    attempts: DataFrame, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Add the verdict columns to every attempt, and the ``reason`` if it failed.

    ``is_valid`` and ``alert_type`` only indicate whether the fetch succeeded: a fetched certificate
    that has expired is flagged only in ``cert_status``. Spark prunes unused verdict columns.
    """
    steps = _grading_steps(validate_threshold(expiry_threshold))
    return _apply_steps(steps, with_validity(attempts)).drop("_error")


def grade_successful_attempts(
    attempts: DataFrame, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Return deduplicated successful attempts with their days to expiry and certificate status."""
    days = F.col("days_to_expiry")
    # Deduplicate before filtering out unparseable dates, so Spark does not parse the dates twice.
    return (
        grade_attempts(without_error(attempts))
        .dropDuplicates(["attempt_id"])
        .filter(days.isNotNull())
        .select(
            "attempt_id",
            days,
            expiry_status(days, expiry_threshold).alias("cert_status"),
        )
    )


def deciding_attempt_order() -> list[Column]:
    """Return sort keys that rank a check's earliest success, or else its last failure, first."""
    succeeded = F.col("is_valid")
    order_columns = (F.col("attempt"), F.col("attempt_id"))
    return [
        ~succeeded,
        *(
            F.when(succeeded, col).otherwise(F.bitwise_not(col))
            for col in order_columns
        ),
    ]


def assess(
    attempts: DataFrame, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Return the deciding attempt of each check, with the columns from ``grade_attempts``.

    Grading runs first so that the single shuffle moves compact verdicts instead of certificates.
    An endpoint has at most one check per run, regardless of its attempt count, so downstream
    windows partitioned by endpoint are safely bounded by the number of runs.
    """
    return first_per_group(
        grade_attempts(attempts, expiry_threshold), CHECK_KEY, deciding_attempt_order()
    )


def assess_successes(
    attempts: DataFrame, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Return the successful checks from ``assess``.

    Errors never outrank a success, so they are filtered out first.
    """
    return assess(without_error(attempts), expiry_threshold).filter("is_valid")


def resolve_attempts(attempts: DataFrame) -> DataFrame:
    """Return each check's deciding attempt, its outcome, and the number of distinct attempts."""
    error_message = F.when(
        ~F.col("is_valid"), F.coalesce("error", F.lit(UNPARSEABLE_DATE))
    )
    outcomes = deduplicate_attempts(
        with_validity(attempts),
        *CHECK_KEY,
        "attempt",
        "is_valid",
        error_message.alias("error"),
    )
    outcome = F.struct("attempt_id", "attempt", F.col("is_valid").alias("ok"), "error")
    return (
        outcomes.groupBy(*CHECK_KEY)
        .agg(
            F.min_by(outcome, F.struct(*deciding_attempt_order())).alias("deciding"),
            F.count("*").alias("attempts"),
        )
        .select("run_id", "endpoint_id", "deciding.*", "attempts")
    )


def endpoint_timeline_window() -> WindowSpec:
    """Return a window over each endpoint's checks, oldest first."""
    return Window.partitionBy("endpoint_id").orderBy(*CHECK_ORDER)


def preceding_checks_window() -> WindowSpec:
    """Return a window over an endpoint's earlier checks, excluding the current row."""
    return endpoint_timeline_window().rowsBetween(Window.unboundedPreceding, -1)


def get_latest_checks(checks: DataFrame) -> DataFrame:
    """Return the latest check for each endpoint."""
    return first_per_group(
        checks, ["endpoint_id"], [F.desc(name) for name in CHECK_ORDER]
    )


def to_result_rows(checks: DataFrame) -> DataFrame:
    """Select each check's hostname, port and ten verdict columns."""
    return checks.select("hostname", "port", *VERDICT_COLUMNS)


def stamp_run(rows: DataFrame, run_at: datetime) -> DataFrame:
    """Add a constant ``run_date`` column, as a UTC string that sorts chronologically."""
    return rows.withColumn("run_date", F.lit(f"{as_utc(run_at):%Y-%m-%d %H:%M:%S}"))


def _apply_steps(steps: _ColumnSteps, rows: DataFrame) -> DataFrame:
    for columns in steps:
        rows = rows.withColumns(columns)
    return rows


@built_once
def _validity_steps() -> _ColumnSteps:
    has_parsed_dates = (
        F.col("not_before_s").isNotNull() & F.col("not_after_s").isNotNull()
    )
    return (
        {
            "not_before_s": parse_certificate_date(F.col("not_before")),
            "not_after_s": parse_certificate_date(F.col("not_after")),
        },
        {"is_valid": F.col("error").isNull() & has_parsed_dates},
    )


@built_once
def _grading_steps(expiry_threshold: float) -> _ColumnSteps:
    is_valid = F.col("is_valid")
    reason = F.col("reason")
    days = days_until_expiry(F.col("not_after_s"), F.col("observed_at"))
    status = expiry_status(F.col("days_to_expiry"), expiry_threshold)

    def when_valid(success_value: Column | str, failure_value: Column | str) -> Column:
        return F.when(is_valid, success_value).otherwise(failure_value)

    return (
        {"_error": F.lower("error")},
        {
            "reason": F.when(
                ~is_valid, failure_reason(F.col("hostname"), F.col("_error"))
            ),
            "days_to_expiry": F.when(is_valid, days),
        },
        {
            "cert_issuer": when_valid(
                issuer_organization(F.col("issuer")), NOT_AVAILABLE
            ),
            "cert_subject": when_valid(
                subject_common_name(F.col("subject")), NOT_AVAILABLE
            ),
            "valid_from": when_valid(
                utc_date_text(F.col("not_before_s")), NOT_AVAILABLE
            ),
            "valid_to": when_valid(utc_date_text(F.col("not_after_s")), NOT_AVAILABLE),
            "cert_status": when_valid(status, failure_status(reason)),
            "issue_category": when_valid(CERT_OK, failure_category(reason)),
            "error_message": when_valid(
                "", F.coalesce("error", F.lit(UNPARSEABLE_DATE))
            ),
            "alert_type": when_valid(NO_ALERT, INVALID_ALERT),
        },
    )
