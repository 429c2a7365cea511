"""Approximate aggregations using mergeable sketches, and stratified sampling."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import issuer_organization
from certfleet.functions.times import utc_day
from certfleet.operators.skew import top_n_per_group
from certfleet.operators.verdicts import (
    deduplicate_attempts,
    with_validity,
    without_error,
)
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize

# 2**14 registers take 16 KiB and have a standard error of 0.8 percent.
_HLL_PRECISION = 14
# Bounds the rank error of Spark's approximate quantiles to 1/2000 of the group size.
_QUANTILE_ACCURACY = 2_000


class IssuerHostnameSketches:
    """Approximate distinct hostname counts, using one HyperLogLog sketch per issuer and UTC day."""

    def __init__(self, spark: SparkSession, path: str):
        schema = "cert_issuer string, sketch binary, observed_date date"
        self.sketches = ParquetTable(spark, path, schema)

    def add(self, attempts: DataFrame) -> None:
        """Append sketches of successful attempts. Late and duplicate attempts are safe to add."""
        valid = with_validity(attempts).filter(
            F.col("is_valid") & F.col("hostname").isNotNull()
        )
        # Hash hostnames first because the sketch ignores empty strings.
        sketch = F.hll_sketch_agg(F.xxhash64(F.lower("hostname")), _HLL_PRECISION)
        self.sketches.append(
            valid.groupBy(
                issuer_organization(F.col("issuer")).alias("cert_issuer"),
                utc_day("observed_at").alias("observed_date"),
            ).agg(sketch.alias("sketch"))
        )

    def estimates(self, days: int = 30) -> DataFrame:
        """Estimate distinct hostnames per issuer, daily and over a trailing window of ``days``."""
        # Each window partition has one row per day, regardless of the issuer's hostname count.
        trailing_window = (
            Window.partitionBy("cert_issuer")
            .orderBy(F.unix_date("observed_date"))
            .rangeBetween(1 - days, Window.currentRow)
        )
        merged = F.hll_union_agg("sketch")
        return (
            self.sketches.read()
            .groupBy("cert_issuer", "observed_date")
            .agg(merged.alias("sketch"))
            .select(
                "cert_issuer",
                "observed_date",
                F.hll_sketch_estimate("sketch").alias("hostnames_day"),
                F.hll_sketch_estimate(merged.over(trailing_window)).alias(
                    f"hostnames_{days}d"
                ),
            )
        )


def estimate_expiry_quantiles(checks: DataFrame) -> DataFrame:
    """Estimate p05, p50 and p95 days to certificate expiry per run and issuer."""
    quantiles = {"p05_days": 0.05, "p50_days": 0.5, "p95_days": 0.95}
    return (
        checks.filter("is_valid")
        .groupBy("run_id", "cert_issuer")
        .agg(
            F.count("*").alias("n"), *_quantile_aggregates("days_to_expiry", quantiles)
        )
    )


def estimate_handshake_quantiles(attempts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 handshake latency per host, and include the exact maximum."""
    handshakes = without_error(attempts).dropna(subset=["hostname", "elapsed_ms"])
    return (
        deduplicate_attempts(
            handshakes, F.lower("hostname").alias("hostname"), "elapsed_ms"
        )
        .groupBy("hostname")
        .agg(
            F.count("*").alias("n"),
            *_quantile_aggregates(
                "elapsed_ms", {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
            ),
            F.max("elapsed_ms").alias("max_ms"),
        )
    )


def find_frequent_errors(attempts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find error messages that account for at least ``min_share`` of all errors.

    Messages are counted by 64-bit hash to avoid shuffling long, rare strings. Counts are exact
    unless hashes collide. The frequent messages are then recovered by joining back to the log.
    """
    failed = attempts.filter(F.col("error").isNotNull())
    failed = failed.withColumn("fingerprint", F.xxhash64("error"))
    counts = materialize(
        deduplicate_attempts(failed, "fingerprint")
        .groupBy("fingerprint")
        .agg(F.count("*").alias("attempts")),
        "error-counts",
    )
    total = counts.agg(F.sum("attempts")).first()[0] or 0
    # At most 1 / min_share messages can meet the threshold, which bounds the broadcast size.
    frequent = counts.filter(F.col("attempts") / max(total, 1) >= min_share)
    return (
        failed.join(F.broadcast(frequent), "fingerprint")
        .select("error", "attempts", F.lit(total).cast("long").alias("total_errors"))
        .distinct()
    )


def sample_for_recheck(
    run_checks: DataFrame, per_stratum: int = 20, seed: int = 0
) -> DataFrame:
    """Sample one run's checks, stratified by status and issue category.

    Selects the smallest seeded hashes, so a given seed yields the same sample in any row order.
    """
    strata = ["cert_status", "issue_category"]
    checks = materialize(
        run_checks.select("endpoint_id", "hostname", "port", *strata), "strata"
    )
    seeded_hash = F.xxhash64(F.lit(seed), "endpoint_id")
    stratum_sizes = checks.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    return (
        top_n_per_group(
            checks, strata, [seeded_hash, "endpoint_id"], per_stratum, "draw"
        )
        .join(stratum_sizes, strata)
        .select(*checks.columns, "stratum_size")
    )


def _quantile_aggregates(column: str, quantiles: dict[str, float]) -> list[Column]:
    """Build one column per named quantile, sharing a single ``percentile_approx`` aggregate."""
    estimates = F.percentile_approx(
        column, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
