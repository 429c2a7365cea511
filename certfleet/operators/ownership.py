"""Findings grouped by owning team and by domain."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.counts import status_counts
from certfleet.functions.hostnames import (
    domain_and_ancestors,
    is_valid_hostname,
    label_count,
    parent_domain,
)
from certfleet.functions.times import floor_div, to_micros
from certfleet.functions.vocabulary import (
    EXPIRED,
    EXPIRING_SOON,
    INVALID,
    STATUS_COLUMNS,
    VALID,
)
from certfleet.operators.history import find_lapse_incidents
from certfleet.operators.inventory import CERTIFICATE_KEY
from certfleet.operators.renewals import find_renewal_events
from certfleet.operators.skew import top_n_per_group
from certfleet.operators.verdicts import CHECK_KEY, CHECK_ORDER
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize

UNASSIGNED = "unassigned"
WHOLE_FLEET = "(all)"
MALFORMED_NAMES = "(malformed)"

_FINDINGS_SCHEMA = """
    team string, endpoint_id bigint, hostname string, port int, cert_status string,
    days_to_expiry int, cert_issuer string, valid_to string, issue_category string,
    error_message string, team_folder string
"""


def with_team(checks: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the owning ``team``, trimmed and lowercased, or ``unassigned`` if there is none."""
    team = F.coalesce(F.nullif(F.lower(F.trim("team")), F.lit("")), F.lit(UNASSIGNED))
    return checks.join(
        hosts.select("endpoint_id", "team"), "endpoint_id", "left"
    ).withColumn("team", team)


def publish_team_findings(
    run_checks: DataFrame, hosts: DataFrame, path: str
) -> DataFrame:
    """Write one run's non-valid checks, partitioned by team, and return the stored rows."""
    findings = with_team(run_checks.filter(F.col("cert_status") != VALID), hosts)
    table = ParquetTable(run_checks.sparkSession, path, _FINDINGS_SCHEMA, "team_folder")
    # Range partitioning gives a small team one file and spreads a large team across many tasks.
    output_df = findings.withColumn("team_folder", _safe_folder_name(F.col("team")))
    table.replace(output_df.repartitionByRange("team_folder", "endpoint_id"))
    return table.read().drop("team_folder")


def build_team_digest(findings: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each team's ``top_n`` most urgent findings, with its total finding count."""
    status = F.col("cert_status")
    severity = (
        F.when(status == EXPIRED, 1).when(status == EXPIRING_SOON, 2).otherwise(3)
    )
    urgency_order = [severity, F.asc_nulls_first("days_to_expiry"), "endpoint_id"]
    team_totals = findings.groupBy("team").agg(F.count("*").alias("team_findings"))
    return (
        top_n_per_group(findings, ["team"], urgency_order, top_n, "urgency_rank")
        .join(team_totals, "team")
        .select(
            "team",
            "urgency_rank",
            "endpoint_id",
            "hostname",
            "port",
            "cert_status",
            "days_to_expiry",
            "team_findings",
        )
    )


def compute_team_renewal_stats(
    checks: DataFrame, hosts: DataFrame, min_lead_days: int = 7
) -> DataFrame:
    """Compute renewal, late renewal and lapse statistics for each team.

    A renewal is a replacement that extends the expiry by at least a day. It is late if it was first
    seen with fewer than ``min_lead_days`` left on the old certificate. ``ignored_warnings`` counts
    the warnings that preceded a lapse.
    """
    columns = [
        *CHECK_KEY,
        *CHECK_ORDER,
        *CERTIFICATE_KEY,
        "is_valid",
        "cert_status",
        "not_after_s",
    ]
    history = materialize(
        checks.filter(F.col("cert_status") != INVALID).select(columns), "history"
    )
    renewals = find_renewal_events(history).filter(F.col("extension_days") > 0)
    events = renewals.unionByName(
        find_lapse_incidents(history), allowMissingColumns=True
    )
    max_fix_micros = F.max(F.unix_micros("fixed_at") - F.unix_micros("started_at"))
    return (
        with_team(events, hosts)
        .groupBy("team")
        .agg(
            F.count("lead_days").alias("renewals"),
            F.count_if(F.col("lead_days") < min_lead_days).alias("late_renewals"),
            F.count("started_at").alias("lapses"),
            (F.count("started_at") - F.count("fixed_at")).alias("open_lapses"),
            F.coalesce(F.sum("warnings"), F.lit(0)).alias("ignored_warnings"),
            floor_div(max_fix_micros, to_micros(timedelta(hours=1))).alias(
                "slowest_fix_hours"
            ),
        )
    )


def rollup_by_domain(run_checks: DataFrame) -> DataFrame:
    """Count one run's checks by status for every ancestor domain and for the whole fleet.

    Checks are pre-aggregated by immediate parent, so only aggregates are exploded to ancestors.
    """
    hostname = F.col("hostname")
    nearest_parent = F.col("nearest")
    parent = parent_domain(F.lower(F.replace(hostname, F.lit("\n"))))
    parent_counts = run_checks.groupBy(
        F.when(is_valid_hostname(hostname), parent)
        .otherwise(MALFORMED_NAMES)
        .alias("nearest")
    ).agg(
        F.count("*").alias("endpoints"),
        *status_counts(),
        F.min("days_to_expiry").alias("least_days"),
    )
    ancestors = F.when(nearest_parent.isNull(), F.array()).otherwise(
        domain_and_ancestors(nearest_parent)
    )
    domain = F.col("domain_name")
    depth = F.when(domain.isin(WHOLE_FLEET, MALFORMED_NAMES), 0).otherwise(
        label_count(domain)
    )
    return (
        parent_counts.withColumn(
            "domain_name", F.explode(F.array_append(ancestors, WHOLE_FLEET))
        )
        .groupBy(domain, depth.alias("depth"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("endpoints", *STATUS_COLUMNS.values())
            ),
            F.min("least_days").alias("least_days"),
        )
    )


def _safe_folder_name(team: Column) -> Column:
    """Return the team name if it is a portable folder name, otherwise its SHA-256 hash."""
    return F.when(team.rlike(r"\A[a-z0-9][a-z0-9_-]{0,59}\z"), team).otherwise(
        F.sha2(team, 256)
    )
