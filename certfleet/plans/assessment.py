"""Jobs that derive verdicts from logged attempts, plus jobs for each intermediate step."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    issuer_organization,
    subject_common_name,
)
from certfleet.functions.times import utc_date_text
from certfleet.operators import errors, verdicts
from certfleet.plans.defaults import AS_OF
from certfleet.plans.inputs import latest_run_checks, load_successful_checks
from certfleet.sources.fleet import Fleet


def assess_certificates(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Return the ten-column verdict for every endpoint in every logged run."""
    checks = verdicts.assess(Fleet(spark, data_dir).attempts(), expiry_threshold)
    return checks.select(*verdicts.CHECK_COLUMNS)


def success_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Return the verdicts of checks that fetched a certificate."""
    checks = load_successful_checks(Fleet(spark, data_dir), expiry_threshold)
    return checks.select(*verdicts.CHECK_COLUMNS)


def failure_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdicts of failed checks, each with its category and raw error."""
    return assess_certificates(spark, data_dir).filter(~F.col("is_valid"))


def flatten_details(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Return the latest finished run as flat rows of hostname, port and verdict columns."""
    checks = latest_run_checks(Fleet(spark, data_dir), expiry_threshold)
    return verdicts.to_result_rows(checks)


def stamp_run(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    now: datetime = AS_OF,
) -> DataFrame:
    """Rebuild the latest finished run's results from the log, with a constant ``run_date``."""
    results = flatten_details(spark, data_dir, expiry_threshold=expiry_threshold)
    return verdicts.stamp_run(results, now)


def resolve_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each check's deciding attempt: its first success, or else its last failure."""
    return verdicts.resolve_attempts(Fleet(spark, data_dir).attempts())


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category, reason and status of every failed attempt."""
    return errors.classify_failed_attempts(Fleet(spark, data_dir).attempts())


def parse_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched certificate's validity bounds as Unix timestamps and UTC dates."""
    parsed = verdicts.with_validity(_load_fetched_attempts(spark, data_dir))
    return verdicts.deduplicate_attempts(
        parsed, "not_before_s", "not_after_s"
    ).withColumns(
        {
            "valid_from": utc_date_text(F.col("not_before_s")),
            "valid_to": utc_date_text(F.col("not_after_s")),
        }
    )


def format_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched certificate's validity bounds, formatted for reports."""
    return parse_validity(spark, data_dir).select(
        "attempt_id", "valid_from", "valid_to"
    )


def expiry_status(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
) -> DataFrame:
    """Classify each parseable certificate by its whole days to expiry at observation time."""
    return verdicts.grade_successful_attempts(
        Fleet(spark, data_dir).attempts(), expiry_threshold
    )


def days_to_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable certificate's whole days to expiry at observation time."""
    return expiry_status(spark, data_dir).drop("cert_status")


def certificate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuer organization and subject common name of every fetched certificate."""
    return verdicts.deduplicate_attempts(
        _load_fetched_attempts(spark, data_dir), _issuer_column(), _subject_column()
    )


def issuer_org(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issuer organization of every fetched certificate."""
    return verdicts.deduplicate_attempts(
        _load_fetched_attempts(spark, data_dir), _issuer_column()
    )


def subject_cn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject common name of every fetched certificate."""
    return verdicts.deduplicate_attempts(
        _load_fetched_attempts(spark, data_dir), _subject_column()
    )


def _load_fetched_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return verdicts.without_error(Fleet(spark, data_dir).attempts())


def _issuer_column() -> Column:
    return issuer_organization(F.col("issuer")).alias("cert_issuer")


def _subject_column() -> Column:
    return subject_common_name(F.col("subject")).alias("cert_subject")
