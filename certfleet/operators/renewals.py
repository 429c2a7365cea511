"""Certificate renewal history and planning."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.certificates import days_until_expiry
from certfleet.functions.failures import WRONG_HOSTNAME
from certfleet.functions.hostnames import covering_wildcard
from certfleet.functions.times import SECONDS_PER_DAY, floor_div, utc_date_text
from certfleet.functions.vocabulary import EXPIRED, EXPIRING_SOON, VALID
from certfleet.operators.graphs import connected_components, resolve_roots
from certfleet.operators.inventory import (
    CERTIFICATE_KEY,
    certificate_struct,
    get_certificate_observations,
)
from certfleet.operators.skew import first_per_group, skew_join
from certfleet.operators.verdicts import endpoint_timeline_window
from certfleet.sources.workspace import materialize


def find_renewal_events(checks: DataFrame) -> DataFrame:
    """Find observations where an endpoint's certificate differs from its previous one.

    ``lead_days`` is the old certificate's remaining validity, and ``extension_days`` is the number
    of days from the old expiry to the new one.
    """
    old_expiry = F.col("old_not_after_s")
    extension_days = floor_div(F.col("not_after_s") - old_expiry, SECONDS_PER_DAY).cast(
        "int"
    )
    return (
        _with_previous_certificate(checks)
        .filter(F.col("old") != F.col("new"))
        .select(
            "endpoint_id",
            "run_id",
            "observed_at",
            F.col("old.cert_issuer").alias("old_issuer"),
            F.col("old.serial_number").alias("old_serial"),
            F.col("cert_issuer").alias("new_issuer"),
            F.col("serial_number").alias("new_serial"),
            days_until_expiry(old_expiry, F.col("observed_at")).alias("lead_days"),
            extension_days.alias("extension_days"),
        )
    )


def build_certificate_lineage(checks: DataFrame) -> DataFrame:
    """Return each certificate's parent, root ancestor and number of renewals since that root.

    The parent is the certificate it replaced most often, among those first seen before it.
    """
    transitions = materialize(
        _with_previous_certificate(checks)
        .groupBy("new", F.nullif(F.col("old"), F.col("new")).alias("old"))
        .agg(F.count("*").alias("times"), F.min("observed_at").alias("first_seen")),
        "successions",
    )
    certificates = transitions.groupBy("new").agg(
        F.min("first_seen").alias("new_since")
    )
    replacements = transitions.filter(F.col("old").isNotNull())
    candidates = skew_join(replacements, certificates, ["new"])
    candidates = skew_join(candidates, certificates.toDF("old", "old_since"), ["old"])
    parents = first_per_group(
        candidates.filter(F.col("old_since") < F.col("new_since")),
        ["new"],
        [F.desc("times"), "old"],
    )
    parents = materialize(
        parents.select("new", "old").toDF("node", "target"), "parents"
    )

    origin = F.coalesce("root", "node")
    return (
        certificates.withColumnRenamed("new", "node")
        .join(parents, "node", "left")
        .join(resolve_roots(parents), "node", "left")
        .select(
            "node.*",
            F.col("target.cert_issuer").alias("parent_issuer"),
            F.col("target.serial_number").alias("parent_serial"),
            origin["cert_issuer"].alias("origin_issuer"),
            origin["serial_number"].alias("origin_serial"),
            F.coalesce("hops", F.lit(0)).cast("int").alias("generation"),
        )
    )


def find_renewal_groups(checks: DataFrame) -> DataFrame:
    """Group hostnames that are connected by shared certificates, directly or transitively.

    Linking each hostname to the smallest one on the same certificate yields the same connected
    components as linking all pairs, with only one edge per hostname and certificate.
    """
    host_certs = materialize(
        get_certificate_observations(checks)
        .filter(F.col("hostname").isNotNull())
        .select(F.lower("hostname").alias("node"), *CERTIFICATE_KEY)
        .distinct(),
        "certificate-uses",
    )
    min_hostnames = host_certs.groupBy(*CERTIFICATE_KEY).agg(
        F.min("node").alias("leader")
    )
    edges = materialize(
        skew_join(host_certs, min_hostnames, CERTIFICATE_KEY).select("node", "leader"),
        "links",
    )

    # Count each certificate only at its smallest hostname to avoid double counting within a group.
    members = materialize(
        edges.groupBy("node")
        .agg(F.count_if(F.col("node") == F.col("leader")).alias("certificates"))
        .join(connected_components(edges.toDF("left", "right")), "node", "left")
        .select(
            F.col("node").alias("hostname"),
            F.coalesce("component", "node").alias("group_name"),
            "certificates",
        ),
        "group-members",
    )
    group_sizes = members.groupBy("group_name").agg(
        F.count("*").alias("group_hostnames"),
        F.sum("certificates").alias("group_certificates"),
    )
    return skew_join(members, group_sizes, ["group_name"]).select(
        "hostname", "group_name", "group_hostnames", "group_certificates"
    )


def rank_renewal_priorities(
    run_checks: DataFrame, hosts: DataFrame, top_n: int = 100
) -> DataFrame:
    """The expiring or expired certificates of one run that the most endpoints depend on."""
    priority_order = [F.desc("endpoints"), "least_days", *CERTIFICATE_KEY]
    return (
        get_certificate_observations(run_checks)
        .filter(F.col("cert_status").isin(EXPIRING_SOON, EXPIRED))
        .join(hosts.select("endpoint_id", "team"), "endpoint_id", "left")
        .groupBy(*CERTIFICATE_KEY)
        .agg(
            F.count("*").alias("endpoints"),
            F.count_distinct("team").alias("teams"),
            F.min("days_to_expiry").alias("least_days"),
        )
        .orderBy(*priority_order)
        .limit(top_n)
        .select(
            F.row_number().over(Window.orderBy(*priority_order)).alias("priority"), "*"
        )
    )


def find_replacement_candidates(run_checks: DataFrame) -> DataFrame:
    """Find valid replacement certificates for one run's expired, expiring and mismatched endpoints.

    A certificate matches if it lists the hostname or its covering wildcard. Candidates are
    aggregated by name before the join, so no endpoint-certificate pairs are generated.
    """
    status = F.col("cert_status")
    needs_replacement = status.isin(EXPIRED, EXPIRING_SOON) | (
        F.col("reason") == WRONG_HOSTNAME.reason
    )
    is_candidate = (status == VALID) & F.col("serial_number").isNotNull()
    relevant_checks = materialize(
        run_checks.filter(needs_replacement | is_candidate).select(
            "endpoint_id",
            "hostname",
            "cert_status",
            *CERTIFICATE_KEY,
            "not_after_s",
            "alt_names"
        ),
        "needs-and-offers",
    )

    hostname = F.lower("hostname")
    lookup_names = relevant_checks.filter(status != VALID).select(
        "endpoint_id",
        "hostname",
        F.posexplode(F.array(hostname, covering_wildcard(hostname))).alias(
            "by_wildcard", "name"
        ),
    )
    # A certificate that matches both exactly and by wildcard is counted once, under the wildcard.
    match_count = F.when(F.col("by_wildcard") == 1, F.col("certificates")).otherwise(
        F.col("certificates_without_wildcard")
    )
    return (
        skew_join(
            lookup_names,
            _aggregate_candidates_by_name(relevant_checks.filter(status == VALID)),
            ["name"],
        )
        .groupBy("endpoint_id", "hostname")
        .agg(
            F.coalesce(F.sum(match_count), F.lit(0)).alias("candidates"),
            F.min("best").alias("best"),
        )
        .select(
            "endpoint_id",
            "hostname",
            "candidates",
            F.col("best.cert_issuer").alias("best_issuer"),
            F.col("best.serial_number").alias("best_serial"),
            utc_date_text(-F.col("best.latest_first")).alias("best_valid_to"),
        )
    )


def _aggregate_candidates_by_name(candidates: DataFrame) -> DataFrame:
    """Count the certificates per subject alternative name and pick the one that expires last."""
    alt_names = materialize(
        candidates.select(*CERTIFICATE_KEY, "not_after_s", "alt_names")
        .distinct()
        .withColumn("name", F.explode("alt_names"))
        .groupBy(*CERTIFICATE_KEY, F.lower("name").alias("name"))
        .agg(F.max("not_after_s").alias("not_after_s")),
        "offered-names",
    )
    wildcards = alt_names.filter(F.col("name").startswith("*.")).select(
        *CERTIFICATE_KEY,
        F.col("name").alias("wildcard"),
        F.lit(True).alias("has_wildcard")
    )
    alt_names = alt_names.withColumn("wildcard", covering_wildcard(F.col("name")))
    sort_key = F.struct((-F.col("not_after_s")).alias("latest_first"), *CERTIFICATE_KEY)
    return (
        skew_join(alt_names, wildcards, [*CERTIFICATE_KEY, "wildcard"])
        .groupBy("name")
        .agg(
            F.count("*").alias("certificates"),
            F.count_if(F.col("has_wildcard").isNull()).alias(
                "certificates_without_wildcard"
            ),
            F.min(sort_key).alias("best"),
        )
    )


def _with_previous_certificate(checks: DataFrame) -> DataFrame:
    """Return observations with their current (``new``) and previous (``old``) certificates."""
    endpoint_window = endpoint_timeline_window()
    return get_certificate_observations(checks).withColumns(
        {
            "new": certificate_struct(),
            "old": F.lag(certificate_struct()).over(endpoint_window),
            "old_not_after_s": F.lag("not_after_s").over(endpoint_window),
        }
    )
