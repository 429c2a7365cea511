"""Per-endpoint status history, alerts and availability.

All windows are partitioned by endpoint, so each partition has at most one check per run.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.counts import sum_if
from certfleet.functions.times import timestamp_lit, to_micros, utc_date, utc_midnight
from certfleet.functions.vocabulary import (
    EXPIRED,
    EXPIRING_SOON,
    INPUT_ERROR,
    INVALID,
    NETWORK_ERROR,
    VALID,
)
from certfleet.operators.verdicts import CHECK_ORDER, endpoint_timeline_window

# A change in any of these columns starts a new period in an endpoint's status history.
VERDICT_STATE_COLUMNS = ("cert_status", "issue_category")


def is_period_start(state_columns: Sequence[str]) -> Column:
    """Flag an endpoint's first check and each check where ``state_columns`` changed."""
    current = F.struct(*state_columns)
    return ~current.eqNullSafe(F.lag(current).over(endpoint_timeline_window()))


def build_state_periods(checks: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Collapse an endpoint's consecutive checks with equal ``state_columns`` into periods.

    Each period ends when the next starts, and the last is open-ended. The ``checks`` count is the
    difference between the starting row numbers, so only the first check of each period is kept.
    """
    timeline = endpoint_timeline_window()
    full_window = timeline.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    period_starts = checks.withColumns(
        {
            "position": F.row_number().over(timeline),
            "past_the_end": F.count("*").over(full_window) + 1,
            "starts_period": is_period_start(state_columns),
        }
    ).filter("starts_period")
    next_position = F.coalesce(F.lead("position").over(timeline), "past_the_end")
    return period_starts.select(
        "endpoint_id",
        F.row_number().over(timeline).alias("period_no"),
        *state_columns,
        F.col("observed_at").alias("started_at"),
        F.lead("observed_at").over(timeline).alias("ended_at"),
        (next_position - F.col("position")).alias("checks"),
    )


def build_status_history(checks: DataFrame) -> DataFrame:
    """Return the periods during which each endpoint's status and issue category were unchanged."""
    return build_state_periods(checks, VERDICT_STATE_COLUMNS)


def status_alerts(checks: DataFrame, *extra_columns: str) -> DataFrame:
    """Build an alert for each status transition, treating an endpoint's initial status as valid.

    Any ``extra_columns`` are passed through from the check.
    """
    old = F.coalesce("old_status", F.lit(VALID))
    new = F.col("cert_status")
    alert = (
        F.when(new == VALID, "cleared")
        .when(old == VALID, "raised")
        .otherwise("changed")
    )
    return (
        checks.withColumn("old_status", F.lag(new).over(endpoint_timeline_window()))
        .filter(old != new)
        .select(
            "endpoint_id",
            "run_id",
            "observed_at",
            "old_status",
            new.alias("new_status"),
            alert.alias("alert"),
            *extra_columns,
        )
    )


def find_lapse_incidents(checks: DataFrame) -> DataFrame:
    """Find each endpoint's expired-certificate periods and count the warnings just before each.

    Invalid checks carry no certificate information, so they neither start nor end a lapse.
    """
    periods = build_state_periods(
        checks.filter(F.col("cert_status") != INVALID), ["cert_status"]
    )
    period_window = Window.partitionBy("endpoint_id").orderBy("period_no")
    warning_count = F.when(
        F.col("cert_status") == EXPIRING_SOON, F.col("checks")
    ).otherwise(0)
    return (
        periods.withColumn(
            "warnings", F.lag(warning_count, default=0).over(period_window)
        )
        .filter(F.col("cert_status") == EXPIRED)
        .select(
            "endpoint_id",
            F.row_number().over(period_window).alias("incident_no"),
            "started_at",
            F.col("ended_at").alias("fixed_at"),
            F.col("checks").alias("expired_checks"),
            "warnings",
        )
    )


def compute_monthly_availability(
    checks: DataFrame, now: datetime, max_staleness: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute the share of observed time with a healthy certificate, per endpoint and UTC month.

    A check's status applies until the next check, capped by ``max_staleness`` and ``now``.
    """
    start = F.unix_seconds("observed_at")
    end = F.least(
        F.lead(start).over(endpoint_timeline_window()),
        start + int(max_staleness.total_seconds()),
        F.unix_seconds(timestamp_lit(now)),
    )
    intervals = checks.withColumns({"start": start, "end": end}).filter(
        F.col("end") > F.col("start")
    )

    first_month = F.trunc(utc_date(F.col("start")), "month")
    last_day = utc_date(F.col("end") - 1)
    max_month_offset = (
        (F.year(last_day) - F.year(first_month)) * 12
        + F.month(last_day)
        - F.month(first_month)
    )
    month = F.col("month_start")
    overlap_s = F.least("end", utc_midnight(F.add_months(month, 1))) - F.greatest(
        "start", utc_midnight(month)
    )
    is_healthy = F.col("cert_status").isin(VALID, EXPIRING_SOON)
    return (
        intervals.withColumn(
            "month_no", F.explode(F.sequence(F.lit(0), max_month_offset))
        )
        .withColumn("month_start", F.add_months(first_month, "month_no"))
        .groupBy("endpoint_id", "month_start")
        .agg(
            F.sum(overlap_s).alias("covered_s"),
            sum_if(is_healthy, overlap_s).alias("healthy_s"),
        )
        .withColumn("availability", F.col("healthy_s") / F.col("covered_s"))
    )


def find_flapping_endpoints(
    checks: DataFrame, min_flips: int = 4, within: timedelta = timedelta(days=21)
) -> DataFrame:
    """Find endpoints whose ``is_valid`` changed at least ``min_flips`` times in a sliding window."""
    is_flip = F.col("is_valid") != F.lag("is_valid").over(endpoint_timeline_window())
    trailing_window = (
        Window.partitionBy("endpoint_id")
        .orderBy(F.unix_micros("observed_at"))
        .rangeBetween(-to_micros(within), Window.currentRow)
    )
    rolling_flips = F.when(F.col("flip"), F.count_if("flip").over(trailing_window))
    peak_sort_key = F.when(F.col("flip"), F.struct(-F.col("load"), "observed_at"))
    return (
        checks.withColumn("flip", is_flip)
        .withColumn("load", rolling_flips)
        .groupBy("endpoint_id")
        .agg(
            F.count("*").alias("checks"),
            F.count_if("flip").alias("flips"),
            F.max("load").alias("peak_flips"),
            F.min_by("observed_at", peak_sort_key).alias("peak_at"),
        )
        .filter(F.col("peak_flips") >= min_flips)
    )


def find_dead_endpoints(
    checks: DataFrame, hosts: DataFrame, min_checks: int = 5
) -> DataFrame:
    """Find listed endpoints whose last ``min_checks`` checks all had input or network errors."""
    is_unreachable = F.col("issue_category").isin(INPUT_ERROR, NETWORK_ERROR)
    latest_first_window = (
        Window.partitionBy("endpoint_id")
        .orderBy(*(F.desc(name) for name in CHECK_ORDER))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    streaks = (
        checks.withColumn(
            "in_streak", F.bool_and(is_unreachable).over(latest_first_window)
        )
        .groupBy("endpoint_id")
        .agg(
            F.count_if("in_streak").alias("streak_checks"),
            F.min(F.when(F.col("in_streak"), F.col("observed_at"))).alias("dead_since"),
            F.max_by("error_message", F.struct(*CHECK_ORDER)).alias("last_error"),
            F.bool_or("is_valid").alias("ever_worked"),
        )
        .filter(F.col("streak_checks") >= min_checks)
    )
    return hosts.select("endpoint_id", "hostname", "port").join(streaks, "endpoint_id")
