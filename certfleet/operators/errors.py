"""Classify and aggregate failures in the attempt log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.functions.failures import (
    error_template,
    failure_category,
    failure_reason,
    failure_status,
    is_unclassified_error,
)
from certfleet.operators.verdicts import (
    CHECK_KEY,
    deduplicate_attempts,
    grade_attempts,
    with_validity,
)


def classify_failed_attempts(attempts: DataFrame) -> DataFrame:
    """Return deduplicated failed attempts with their category, reason and status."""
    # Validity is not referenced after this filter, so dates are parsed only in the filter.
    failed = (
        with_validity(attempts)
        .filter(~F.col("is_valid"))
        .withColumn("error", F.lower("error"))
    )
    reason = F.col("reason")
    return deduplicate_attempts(
        failed, failure_reason(F.col("hostname"), F.col("error")).alias("reason")
    ).select(
        "attempt_id",
        failure_category(reason).alias("issue_category"),
        reason,
        failure_status(reason).alias("cert_status"),
    )


def summarize_retry_effectiveness(attempts: DataFrame) -> DataFrame:
    """Summarize recovery rate and time spent retrying, by the first attempt's failure reason."""
    wait_ms = F.coalesce("elapsed_ms", F.lit(0)).alias("wait_ms")
    deduped = deduplicate_attempts(
        grade_attempts(attempts), *CHECK_KEY, "attempt", "reason", wait_ms
    )
    check_stats = deduped.groupBy(*CHECK_KEY).agg(
        F.min(F.struct("attempt", "attempt_id", "reason", "wait_ms")).alias("first"),
        F.count("*").alias("tries"),
        F.bool_or(F.col("reason").isNull()).alias("succeeded"),
        F.sum("wait_ms").alias("total_ms"),
    )
    retried_count = F.count_if(F.col("tries") > 1)
    recovered_count = F.count_if("succeeded")
    return (
        check_stats.filter(F.col("first.reason").isNotNull())
        .groupBy(F.col("first.reason").alias("reason"))
        .agg(
            F.count("*").alias("checks"),
            retried_count.alias("retried"),
            recovered_count.alias("recovered"),
            F.try_divide(recovered_count, retried_count).alias("recovery_rate"),
            F.sum(F.col("total_ms") - F.col("first.wait_ms")).alias("retry_ms"),
        )
    )


def group_unknown_errors(attempts: DataFrame) -> DataFrame:
    """Group unclassified errors by ``error_template``, with an example message for each group."""
    unclassified = attempts.filter(
        is_unclassified_error(F.col("hostname"), F.col("error"))
    )
    return (
        deduplicate_attempts(
            unclassified, "endpoint_id", "hostname", "observed_at", "error"
        )
        .groupBy(error_template(F.col("hostname"), F.col("error")).alias("template"))
        .agg(
            F.count("*").alias("attempts"),
            F.count_distinct("endpoint_id").alias("endpoints"),
            F.min("observed_at").alias("first_seen"),
            F.max("observed_at").alias("last_seen"),
            F.min_by("error", "attempt_id").alias("example"),
        )
    )
