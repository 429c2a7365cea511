"""Resolve hostnames to IP addresses through their CNAME chains."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from certfleet.functions.hostnames import normalize_dns_name
from certfleet.functions.vocabulary import NETWORK_ERROR
from certfleet.operators.graphs import resolve_roots
from certfleet.operators.skew import skew_join


def resolve_records(records: DataFrame) -> DataFrame:
    """Resolve each ``hostname`` that has a CNAME, A or AAAA record.

    Returns ``final_name``, ``hops``, the distinct count of ``addresses`` and ``first_address``, all
    null if the CNAME chain has a cycle. CNAME records take precedence over address records. If a
    name has several CNAME targets, the lexicographically smallest is used.
    """
    valid_records = records.filter(F.col("points_to").isNotNull()).withColumn(
        "node", normalize_dns_name(F.col("dns_name"))
    )
    aliases = (
        valid_records.filter(F.col("record_type") == "CNAME")
        .groupBy("node")
        .agg(F.min(normalize_dns_name(F.col("points_to"))).alias("target"))
    )
    addresses = (
        valid_records.filter(F.col("record_type").isin("A", "AAAA"))
        .groupBy(F.col("node").alias("final_name"))
        .agg(
            F.count_distinct("points_to").alias("addresses"),
            F.min("points_to").alias("first_address"),
        )
    )
    cname_chains = resolve_roots(aliases).toDF("hostname", "final_name", "hops")
    direct_hosts = addresses.withColumns(
        {"hostname": F.col("final_name"), "hops": F.lit(0)}
    )
    return skew_join(cname_chains, addresses, ["final_name"]).unionByName(
        direct_hosts.join(cname_chains.select("hostname"), "hostname", "left_anti")
    )


def resolve_aliases(hosts: DataFrame, records: DataFrame) -> DataFrame:
    """Classify each distinct hostname as ``resolved``, ``dangling``, ``loop`` or ``unknown``."""
    names = (
        hosts.select(normalize_dns_name(F.col("hostname")).alias("hostname"))
        .dropna()
        .distinct()
    )
    resolved = resolve_records(records).withColumn(
        "loops", F.col("final_name").isNull()
    )
    is_acyclic = ~F.col("loops").eqNullSafe(True)
    outcome = (
        F.when(~is_acyclic, "loop")
        .when(F.col("addresses") > 0, "resolved")
        .when(F.col("hops") > 0, "dangling")
        .otherwise("unknown")
    )
    return names.join(resolved, "hostname", "left").select(
        "hostname",
        outcome.alias("outcome"),
        F.when(is_acyclic, F.coalesce("final_name", "hostname")).alias("final_name"),
        F.when(is_acyclic, F.coalesce("hops", F.lit(0))).cast("int").alias("hops"),
        F.when(is_acyclic, F.coalesce("addresses", F.lit(0))).alias("addresses"),
        "first_address",
    )


def find_shared_address_outages(
    checks: DataFrame, records: DataFrame, min_checks: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Find shared IP addresses with a high network error rate in each run.

    Checks are pre-aggregated by run and hostname, so a frequently checked hostname contributes only
    one row per run to the join.
    """
    is_unreachable = F.col("issue_category") == NETWORK_ERROR
    failed_at = F.when(is_unreachable, F.col("observed_at"))
    host_stats = checks.groupBy(
        "run_id", normalize_dns_name(F.col("hostname")).alias("hostname")
    ).agg(
        F.count("*").alias("checks"),
        F.count_if(is_unreachable).alias("unreachable"),
        F.min(failed_at).alias("first_failure_at"),
        F.max(failed_at).alias("last_failure_at"),
    )
    addresses = resolve_records(records).select(
        "hostname", F.col("first_address").alias("address")
    )
    return (
        host_stats.join(addresses.dropna(), "hostname")
        .groupBy("run_id", "address")
        .agg(
            F.sum("checks").alias("checks"),
            F.sum("unreachable").alias("unreachable"),
            F.count("first_failure_at").alias("hostnames"),
            F.min("first_failure_at").alias("first_failure_at"),
            F.max("last_failure_at").alias("last_failure_at"),
        )
        .filter(F.col("checks") >= min_checks)
        .filter(F.col("unreachable") >= min_share * F.col("checks"))
    )
