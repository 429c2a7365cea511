"""Inventory of the certificates served by the fleet, with their issuers and expiry dates."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.times import utc_date, utc_date_text
from certfleet.functions.vocabulary import EXPIRED, EXPIRING_SOON, NOT_AVAILABLE
from certfleet.operators.ordering import forward_fill
from certfleet.operators.skew import skew_join
from certfleet.operators.verdicts import CHECK_ORDER, get_latest_checks
from certfleet.sources.workspace import materialize

# Serial numbers are only unique within an issuer.
CERTIFICATE_KEY = ("cert_issuer", "serial_number")


def certificate_struct() -> Column:
    """Return the certificate key as a struct that can be compared and sorted."""
    return F.struct(*CERTIFICATE_KEY)


def get_certificate_observations(checks: DataFrame) -> DataFrame:
    """Return the successful checks that identify the served certificate by serial number."""
    return checks.filter(F.col("is_valid") & F.col("serial_number").isNotNull())


def build_certificate_inventory(checks: DataFrame) -> DataFrame:
    """Return each certificate's latest details, first and last seen times, and usage counts."""
    details = F.struct(*CHECK_ORDER, "cert_subject", "valid_from", "valid_to")
    deployments = (
        get_certificate_observations(checks)
        .groupBy("endpoint_id", F.lower("hostname").alias("hostname"), *CERTIFICATE_KEY)
        .agg(
            F.max(details).alias("latest"),
            F.min("observed_at").alias("first_seen"),
            F.count("*").alias("sightings"),
        )
    )
    return (
        deployments.groupBy(*CERTIFICATE_KEY)
        .agg(
            F.max("latest").alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("sightings").alias("sightings"),
            F.count_distinct("endpoint_id").alias("endpoints"),
            F.count_distinct("hostname").alias("hostnames"),
        )
        .select(
            *CERTIFICATE_KEY,
            "latest.cert_subject",
            "latest.valid_from",
            "latest.valid_to",
            "first_seen",
            F.col("latest.observed_at").alias("last_seen"),
            "sightings",
            "endpoints",
            "hostnames",
        )
    )


def find_last_known_certificates(checks: DataFrame) -> DataFrame:
    """Find the last certificate fetched from the same hostname and port as of each expired check.

    A handshake that fails on an expired certificate returns no issuer or expiry date, so these come
    from an earlier successful check of any endpoint with that address. A single address can account
    for much of the log, so a window partitioned by address would be skewed.
    """
    is_fetched = F.col("is_valid")
    is_expired = F.col("cert_status") == EXPIRED
    known_certificate = F.struct(
        F.col("cert_issuer").alias("known_issuer"),
        F.col("valid_to").alias("known_valid_to"),
        F.col("observed_at").alias("known_at"),
    )
    relevant_checks = checks.filter(is_fetched | is_expired).select(
        "run_id",
        "endpoint_id",
        "hostname",
        "port",
        *CHECK_ORDER,
        "is_valid",
        is_expired.alias("expired"),
        F.when(is_fetched, known_certificate).alias("known"),
    )
    has_address = F.col("hostname").isNotNull() & F.col("port").isNotNull()
    return (
        forward_fill(relevant_checks, ["hostname", "port"], CHECK_ORDER, "known")
        .filter("expired")
        .withColumn("known", F.when(is_fetched | has_address, F.col("known")))
        .select("run_id", "endpoint_id", "hostname", "port", "known.*")
    )


def find_partial_rollouts(checks: DataFrame) -> DataFrame:
    """Find checks whose certificate expires before another seen for the same run and subject."""
    group_keys = ["run_id", "subject"]
    with_subject = checks.filter(
        F.col("is_valid") & ~F.col("cert_subject").isin(NOT_AVAILABLE, "")
    )
    served_certs = materialize(
        with_subject.select(
            "run_id", "endpoint_id", "hostname", "port", "cert_subject", "not_after_s"
        ),
        "served-subjects",
    ).withColumn("subject", F.lower("cert_subject"))
    mixed_groups = (
        served_certs.groupBy(*group_keys, "not_after_s")
        .count()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("versions"),
            F.max("not_after_s").alias("newest_s"),
            F.max_by("count", "not_after_s").alias("updated_endpoints"),
        )
        .filter(F.col("versions") > 1)
    )
    return (
        skew_join(served_certs, mixed_groups, group_keys, "inner")
        .filter(F.col("not_after_s") < F.col("newest_s"))
        .select(
            "run_id",
            "endpoint_id",
            "hostname",
            "port",
            "cert_subject",
            utc_date_text(F.col("not_after_s")).alias("valid_to"),
            utc_date_text(F.col("newest_s")).alias("newest_valid_to"),
            "updated_endpoints",
        )
    )


def build_expiry_calendar(
    checks: DataFrame, hosts: DataFrame, start_date: date, days: int = 90
) -> DataFrame:
    """Count the listed endpoints and the certificates expiring on each day from ``start_date``.

    Uses each endpoint's latest certificate observation. ``endpoints_due`` is a running total that
    includes endpoints already overdue on ``start_date``.
    """
    # Clamp overdue expiries to day -1, so the aggregate below has at most days + 1 rows.
    day_offset = F.greatest(
        F.datediff(utc_date(F.col("not_after_s")), F.lit(start_date)), F.lit(-1)
    )
    daily_expiries = (
        get_latest_checks(get_certificate_observations(checks))
        .join(hosts, "endpoint_id", "left_semi")
        .withColumn("day_no", day_offset)
        .filter(F.col("day_no") < days)
        .groupBy("day_no")
        .agg(
            F.count("*").alias("endpoints"),
            F.count_distinct(*CERTIFICATE_KEY).alias("certificates"),
        )
    )
    calendar = checks.sparkSession.range(-1, days, numPartitions=1)
    return (
        calendar.select(F.col("id").cast("int").alias("day_no"))
        .join(daily_expiries, "day_no", "left")
        .fillna(0)
        .withColumn("endpoints_due", F.sum("endpoints").over(Window.orderBy("day_no")))
        .filter(F.col("day_no") >= 0)
        .select(
            F.date_add(F.lit(start_date), "day_no").alias("expiry_date"),
            "endpoints",
            "certificates",
            "endpoints_due",
        )
    )


def compute_issuer_exposure(checks: DataFrame) -> DataFrame:
    """Compute each issuer's share of successful checks and its expiry statistics, per run."""
    exposure = materialize(
        checks.filter("is_valid")
        .groupBy("run_id", "cert_issuer")
        .agg(
            F.count("*").alias("endpoints"),
            F.count_distinct("serial_number").alias("certificates"),
            F.count_if(F.col("cert_status") == EXPIRING_SOON).alias("expiring_soon"),
            F.count_if(F.col("cert_status") == EXPIRED).alias("expired"),
            F.min("days_to_expiry").alias("least_days"),
        ),
        "issuer-exposure",
    )
    run_totals = exposure.groupBy("run_id").agg(F.sum("endpoints").alias("run_total"))
    return (
        skew_join(exposure, run_totals, ["run_id"])
        .withColumn("share", F.col("endpoints") / F.col("run_total"))
        .drop("run_total")
    )
