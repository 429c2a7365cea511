"""Approximation jobs that produce bounded-size summaries with a small, known error."""

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators import estimates
from certfleet.plans.inputs import latest_run_checks, load_successful_checks
from certfleet.sources.fleet import Fleet
from certfleet.sources.workspace import new_scratch_path


def approx_issuer_reach(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and 30-day distinct hostname counts per issuer from saved daily sketches."""
    sketches = estimates.IssuerHostnameSketches(
        spark, output_dir or new_scratch_path(spark, "issuer-reach")
    )
    sketches.add(Fleet(spark, data_dir).attempts())
    return sketches.estimates()


def approx_expiry_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of days until certificate expiry, per run and issuer."""
    return estimates.estimate_expiry_quantiles(
        load_successful_checks(Fleet(spark, data_dir))
    )


def approx_handshake_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate handshake latency quantiles per host, for comparison with the probe timeout."""
    return estimates.estimate_handshake_quantiles(Fleet(spark, data_dir).attempts())


def approx_frequent_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find error messages that each account for at least 1% of all errors."""
    return estimates.find_frequent_errors(Fleet(spark, data_dir).attempts())


def recheck_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    seed: int = 0,
) -> DataFrame:
    """Sample 20 checks per verdict type from the latest finished run for manual verification."""
    checks = latest_run_checks(Fleet(spark, data_dir), expiry_threshold)
    return estimates.sample_for_recheck(checks, seed=seed)
