"""Streaming jobs that monitor failure rates, failure bursts and retries."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.counts import failure_counts
from certfleet.functions.times import floor_div, to_micros
from certfleet.functions.vocabulary import FAILURE_COLUMNS
from certfleet.operators.incidents import failure_bursts, match_retries
from certfleet.operators.skew import skew_join
from certfleet.operators.verdicts import grade_attempts, with_validity
from certfleet.sources.tables import column_names
from certfleet.sources.upsert_table import UpsertTable
from certfleet.sources.workspace import materialize, materialize_with_metrics
from certfleet.streaming.job import OUTCOME_COLUMNS, StreamJob

_SEEN_ATTEMPTS_SCHEMA = "cell bigint, attempt_id bigint, issue_category string"
_CELL_COUNTS_SCHEMA = """
    cell bigint, attempts bigint, input_errors bigint, network_errors bigint, cert_errors bigint,
    unknown_errors bigint
"""
# Numeric columns for Parquet data skipping: a hostname hash and a timestamp in microseconds.
_HOST_TIME_SCHEMA = "host bigint, micros bigint"
_FAILURES_SCHEMA = (
    "attempt_id bigint, endpoint_id bigint, hostname string, observed_at timestamp"
)
_BURSTS_SCHEMA = """
    hostname string, started_at timestamp, last_at timestamp, failures bigint, endpoints bigint
"""
_ATTEMPTS_SCHEMA = """
    attempt_id bigint, run_id bigint, endpoint_id bigint, attempt int, observed_at timestamp,
    is_valid boolean
"""
_RETRIES_SCHEMA = """
    attempt_id bigint, run_id bigint, endpoint_id bigint, retry_attempt_id bigint, outcome string
"""


class FailureWindowStream(StreamJob):
    """Count attempts and failures by category over sliding event-time windows.

    Attempts are stored by time bucket (``cell``), sized so that every window spans a whole number
    of buckets. Each micro-batch recomputes only the affected buckets, so late or duplicate attempts
    are counted exactly once and the streaming query itself is stateless.
    """

    input_columns = OUTCOME_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: timedelta = timedelta(minutes=30),
        slide: timedelta = timedelta(minutes=10),
    ):
        super().__init__(spark, folder)
        self._spans = [
            f"{to_micros(duration)} microseconds" for duration in (length, slide)
        ]
        self._cell_micros = math.gcd(to_micros(length), to_micros(slide))
        self._seen = UpsertTable(
            spark, f"{folder}/seen", _SEEN_ATTEMPTS_SCHEMA, ["cell", "attempt_id"]
        )
        self._counts = UpsertTable(
            spark, f"{folder}/counts", _CELL_COUNTS_SCHEMA, ["cell"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        bucket = floor_div(F.unix_micros("observed_at"), self._cell_micros)
        return (
            grade_attempts(stream_df)
            .withColumn("cell", bucket)
            .select(column_names(_SEEN_ATTEMPTS_SCHEMA))
        )

    def absorb(self, batch_df: DataFrame) -> None:
        affected_buckets_df = (
            self._seen.upsert(batch_df.distinct()).select("cell").distinct()
        )
        grouped_attempts = self._seen.read(affected_buckets_df).groupBy("cell")
        self._counts.upsert(
            grouped_attempts.agg(F.count("*").alias("attempts"), *failure_counts())
        )

    def result(self) -> DataFrame:
        count_cols = ["attempts", *FAILURE_COLUMNS.values()]
        return (
            self._counts.read()
            .groupBy(
                F.window(
                    F.timestamp_micros(F.col("cell") * self._cell_micros), *self._spans
                )
            )
            .agg(*(F.sum(name).alias(name) for name in count_cols))
            .select(F.col("window.start").alias("window_start"), *count_cols)
            .withColumn(
                "failure_rate", sum(map(F.col, count_cols[1:])) / F.col("attempts")
            )
        )


class FailureBurstStream(StreamJob):
    """Sessionize each host's closely spaced failures into bursts.

    A late failure can merge two bursts, but a session window cannot retract emitted results.
    Instead, each micro-batch finds the bursts within ``gap`` of each host's new failures and
    recomputes them from that host's stored failures for the period.
    """

    input_columns = OUTCOME_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: timedelta = timedelta(minutes=5),
        min_failures: int = 3,
    ):
        super().__init__(spark, folder)
        self._gap = gap
        self._min_failures = min_failures
        self._failures, self._bursts = (
            UpsertTable(
                spark, f"{folder}/{name}", f"{schema}, {_HOST_TIME_SCHEMA}", key_cols
            )
            for name, schema, key_cols in (
                ("failures", _FAILURES_SCHEMA, ["host", "micros", "attempt_id"]),
                ("bursts", _BURSTS_SCHEMA, ["host", "micros", "hostname"]),
            )
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        df = with_validity(stream_df).filter(
            ~F.col("is_valid") & F.col("hostname").isNotNull()
        )
        df = df.withColumn("hostname", F.lower("hostname")).select(
            column_names(_FAILURES_SCHEMA)
        )
        return df.withColumns(_host_time_columns("observed_at"))

    def absorb(self, batch_df: DataFrame) -> None:
        ts = F.col("micros")
        gap = to_micros(self._gap)
        start_ts = F.unix_micros("started_at")
        incoming_df = self._failures.upsert(batch_df.distinct())
        periods_df = incoming_df.select(
            "host", (ts - gap).alias("since"), (ts + gap).alias("until")
        )
        affected_df = materialize(
            _filter_near_periods(self._bursts, periods_df, start_ts), "reopened-bursts"
        )
        failures_df = _filter_near_periods(
            self._failures,
            periods_df.union(affected_df.select("host", start_ts, ts)),
            ts,
        )
        rebuilt_df = failure_bursts(failures_df, self._gap).withColumns(
            _host_time_columns("last_at")
        )
        self._bursts.revise(before=affected_df, after=rebuilt_df)

    def result(self) -> DataFrame:
        bursts_df = self._bursts.read().select(column_names(_BURSTS_SCHEMA))
        return bursts_df.filter(F.col("failures") >= self._min_failures)


class MissingRetryStream(StreamJob):
    """Classify each failed first attempt's retry as ``recovered``, ``failed_again`` or ``missing``.

    A stream-stream outer join would drop retries that arrive behind the watermark. Instead, each
    micro-batch rematches the stored attempts for its ``(run_id, endpoint_id)`` keys, so a
    ``missing`` outcome is updated no matter how late the retry arrives.
    """

    input_columns = OUTCOME_COLUMNS

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: timedelta = timedelta(seconds=60),
    ):
        super().__init__(spark, folder)
        self._within = within
        key_cols = ["run_id", "endpoint_id", "attempt_id"]
        self._tries = UpsertTable(spark, f"{folder}/tries", _ATTEMPTS_SCHEMA, key_cols)
        self._retries = UpsertTable(
            spark, f"{folder}/retries", _RETRIES_SCHEMA, key_cols
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_initial_failure = (F.col("attempt") == 1) & F.col("error").isNotNull()
        attempts_df = with_validity(
            stream_df.filter(is_initial_failure | (F.col("attempt") == 2))
        )
        return attempts_df.select(column_names(_ATTEMPTS_SCHEMA))

    def absorb(self, batch_df: DataFrame) -> None:
        keys_df = (
            self._tries.upsert(batch_df.distinct())
            .select("run_id", "endpoint_id")
            .distinct()
        )
        self._retries.upsert(match_retries(self._tries.read(keys_df), self._within))

    def result(self) -> DataFrame:
        return self._retries.read()


def _host_time_columns(timestamp_col: str) -> dict[str, Column]:
    return {"host": F.xxhash64("hostname"), "micros": F.unix_micros(timestamp_col)}


def _filter_near_periods(
    table: UpsertTable, periods_df: DataFrame, start: Column
) -> DataFrame:
    """Return rows whose ``[start, micros]`` interval overlaps the span of their host's periods."""
    spans_df, metrics = materialize_with_metrics(
        periods_df.groupBy("host").agg(
            F.min("since").alias("since"), F.max("until").alias("until")
        ),
        "host-spans",
        since=F.min("since"),
    )
    df = table.read(spans_df.select("host")).filter(
        F.col("micros") >= F.lit(metrics["since"])
    )
    overlaps_span = (F.col("micros") >= F.col("since")) & (start <= F.col("until"))
    return (
        skew_join(df, spans_df, ["host"], "inner")
        .filter(overlaps_span)
        .drop("since", "until")
    )
