"""Reconcile checks from in-network agents with checks from the central probes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from certfleet.functions.times import to_micros
from certfleet.operators.ordering import forward_fill
from certfleet.operators.skew import first_per_group
from certfleet.sources.workspace import materialize

_ADDRESS_COLUMNS = ("host", "port")


def reconcile(
    agent_checks: DataFrame,
    checks: DataFrame,
    tolerance: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Compare each assessed agent check with the nearest-in-time central check of its address.

    Hostnames match case-insensitively. The central check may be up to ``tolerance`` before or after
    the agent check, and ties go to the earliest. This as-of join unions both inputs and fills
    forward and backward, which avoids a join explosion on frequently checked addresses.
    """
    event_time = F.unix_micros("observed_at").alias("at")
    host = F.lower("hostname").alias("host")
    agent_check = F.struct(
        "line_id", "agent", "hostname", "observed_at", *_verdict_columns()
    ).alias("line")
    agent_df = materialize(
        agent_checks.select(host, "port", event_time, agent_check), "agent-checks"
    )

    central_check = F.struct(
        "run_id", "endpoint_id", event_time, *_verdict_columns()
    ).alias("before")
    central_df = first_per_group(
        checks.select(host, "port", event_time, "attempt_id", central_check),
        [*_ADDRESS_COLUMNS, "at"],
        ["attempt_id"],
    ).join(
        agent_df.select(*_ADDRESS_COLUMNS).distinct(),
        list(_ADDRESS_COLUMNS),
        "left_semi",
    )

    timeline = agent_df.unionByName(
        central_df.drop("attempt_id"), allowMissingColumns=True
    ).withColumns(
        {
            "is_line": F.col("line").isNotNull(),
            "age": -F.col("at"),
            "after": F.col("before"),
        }
    )
    timeline = forward_fill(timeline, _ADDRESS_COLUMNS, ["at", "is_line"], "before")
    timeline = forward_fill(timeline, _ADDRESS_COLUMNS, ["age", "is_line"], "after")

    gap_before = F.col("at") - F.col("before.at")
    gap_after = F.col("after.at") - F.col("at")
    min_gap = F.least(gap_before, gap_after, F.lit(to_micros(tolerance)))
    nearest_check = F.when(gap_before == min_gap, F.col("before")).when(
        gap_after == min_gap, F.col("after")
    )
    return (
        timeline.filter("is_line")
        .withColumn("partner", nearest_check)
        .select(
            "line.line_id",
            "line.agent",
            "line.hostname",
            "port",
            "line.observed_at",
            F.col("line.cert_status").alias("agent_status"),
            "partner.run_id",
            "partner.endpoint_id",
            F.col("partner.cert_status").alias("central_status"),
            _reconciliation_outcome(F.col("line"), F.col("partner")).alias("outcome"),
        )
    )


def _verdict_columns() -> list[Column | str]:
    certificate = F.struct("cert_issuer", "cert_subject", "not_before_s", "not_after_s")
    return ["is_valid", "cert_status", certificate.alias("served")]


def _reconciliation_outcome(agent_check: Column, central_check: Column) -> Column:
    return (
        F.when(central_check.isNull(), "unmatched")
        .when(~agent_check["is_valid"] & ~central_check["is_valid"], "both_failed")
        .when(~agent_check["is_valid"], "agent_failed")
        .when(~central_check["is_valid"], "central_failed")
        .when(agent_check["served"] != central_check["served"], "other_certificate")
        .otherwise("same_certificate")
    )
