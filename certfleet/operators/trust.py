"""Analyze chains of trust from leaf certificates to the trust store.

CA certificates form a graph over distinguished names: each is an edge from subject to issuer.
Cycles and parallel edges make the number of chains unbounded, so chains are never enumerated.
Instead, one summary per name is propagated from the trusted certificates. That computation depends
only on the CA certificates; the fleet is joined to its result afterwards.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.certificates import parse_certificate_date
from certfleet.functions.times import timestamp_lit, utc_date_text
from certfleet.operators.graphs import iterate_until_converged
from certfleet.operators.skew import skew_join
from certfleet.sources.workspace import materialize


def get_valid_authorities(ca_certs: DataFrame, now: datetime) -> DataFrame:
    """Return the CA certificates valid at ``now``, with subject and issuer as JSON join keys."""
    now_s = F.unix_seconds(timestamp_lit(now))
    not_after_s = parse_certificate_date(F.col("not_after"))
    valid_certs = ca_certs.filter(
        now_s.between(parse_certificate_date(F.col("not_before")), not_after_s)
    )
    return materialize(
        valid_certs.select(
            "ca_id",
            F.to_json("subject").alias("subject"),
            F.to_json("issuer").alias("issuer"),
            not_after_s.alias("not_after_s"),
            "in_trust_store",
        ),
        "authorities",
    )


def summarize_chains(authorities: DataFrame) -> DataFrame:
    """Return one summary row for each ``subject`` with at least one chain to the trust store.

    ``length`` is the number of certificates in the shortest chain, ``lasts_until_s`` the latest
    expiry of any chain, and ``needs`` the ``ca_id``s common to every chain.
    """
    # Extending a chain past a trust anchor never improves it.
    trust_anchors = authorities.filter("in_trust_store").select(
        "subject",
        F.lit(1).alias("length"),
        F.col("not_after_s").alias("lasts_until_s"),
        F.array("ca_id").alias("needs"),
    )
    untrusted = authorities.filter(~F.col("in_trust_store"))
    extended_columns = [
        "subject",
        (F.col("length") + 1).alias("length"),
        F.least("lasts_until_s", "not_after_s").alias("lasts_until_s"),
        F.array_union("needs", F.array("ca_id")).alias("needs"),
    ]
    # Collects only one short array per certificate issued to the subject.
    required_ca_lists = F.collect_list("needs")
    aggregations = [
        F.min("length").alias("length"),
        F.max("lasts_until_s").alias("lasts_until_s"),
        F.aggregate(
            required_ca_lists, F.get(required_ca_lists, 0), F.array_intersect
        ).alias("needs"),
    ]

    def propagate_summaries(summaries: DataFrame) -> DataFrame:
        issued_certs = untrusted.join(
            summaries.withColumnRenamed("subject", "issuer"), "issuer"
        )
        return (
            trust_anchors.union(issued_certs.select(extended_columns))
            .groupBy("subject")
            .agg(*aggregations)
        )

    return iterate_until_converged(
        trust_anchors.groupBy("subject").agg(*aggregations),
        propagate_summaries,
        length=F.sum("length"),
        lasts=F.sum("lasts_until_s"),
        needs=F.sum(F.array_size("needs")),
    )


def compute_trust_chain_expiry(
    run_checks: DataFrame, ca_certs: DataFrame, now: datetime
) -> DataFrame:
    """Report whether each certificate fetched in a run has a chain, and if the chain expires first."""
    chains = summarize_chains(get_valid_authorities(ca_certs, now))
    leaf_certs = materialize(
        run_checks.filter("is_valid").select(
            "endpoint_id", _signer_subject(), "not_after_s"
        ),
        "served",
    )
    return skew_join(leaf_certs, chains, ["subject"]).select(
        "endpoint_id",
        F.col("length").isNotNull().alias("has_chain"),
        F.col("length").alias("chain_length"),
        utc_date_text(F.col("lasts_until_s")).alias("chain_valid_to"),
        (F.col("lasts_until_s") < F.col("not_after_s")).alias("cut_short"),
    )


def compute_ca_blast_radius(
    run_checks: DataFrame, ca_certs: DataFrame, now: datetime
) -> DataFrame:
    """Count, per CA certificate, a run's checks that chain to it and those that depend on it."""
    authorities = get_valid_authorities(ca_certs, now)
    signers = materialize(
        run_checks.filter("is_valid").groupBy(_signer_subject()).count(), "signers"
    )
    reachable_counts = (
        _expand_signer_ancestors(signers, authorities)
        .groupBy("subject")
        .agg(F.sum("count").alias("reached_by"))
        .join(authorities, "subject")
    )
    dependent_counts = (
        signers.join(summarize_chains(authorities), "subject")
        .withColumn("ca_id", F.explode("needs"))
        .groupBy("ca_id")
        .agg(F.sum("count").alias("stranded"))
    )
    return (
        ca_certs.select("ca_id")
        .join(reachable_counts.select("ca_id", "reached_by"), "ca_id", "left")
        .join(dependent_counts, "ca_id", "left")
        .fillna(0)
    )


def _signer_subject() -> Column:
    """Return a check's issuer as ``subject``, the join key for the first CA in its chain."""
    return F.to_json("issuer").alias("subject")


def _expand_signer_ancestors(signers: DataFrame, authorities: DataFrame) -> DataFrame:
    """Expand each signer into one row for itself and one for each of its transitive issuers."""
    issuer_edges = authorities.select("subject", "issuer").distinct()
    subject_and_issuer = F.explode(
        F.array("subject", F.coalesce("issuer", "subject"))
    ).alias("subject")

    def add_issuers(ancestors: DataFrame) -> DataFrame:
        joined = ancestors.join(issuer_edges, "subject", "left")
        return joined.select(subject_and_issuer, "count", "signer").distinct()

    return iterate_until_converged(
        signers.withColumn("signer", F.col("subject")), add_issuers
    )
