"""Correlate attempts that are close in time. Input attempts must already be deduplicated."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from certfleet.functions.times import floor_div, to_micros
from certfleet.operators.ordering import forward_fill
from certfleet.operators.skew import skew_join
from certfleet.operators.verdicts import CHECK_KEY
from certfleet.sources.workspace import materialize_with_metrics


def failure_bursts(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize each hostname's failures into bursts, split by intervals longer than ``gap``.

    Time buckets are ``gap`` wide, so all failures in a bucket belong to one burst. The window sorts
    only a host's buckets, so its size is bounded by the time range rather than the failure count.
    """
    bucket = floor_div(F.unix_micros("observed_at"), to_micros(gap)).alias("cell")
    time_bounds = [
        F.min("started_at").alias("started_at"),
        F.max("last_at").alias("last_at"),
    ]
    endpoint_buckets, metrics = materialize_with_metrics(
        failures.groupBy("hostname", bucket, "endpoint_id").agg(
            F.min("observed_at").alias("started_at"),
            F.max("observed_at").alias("last_at"),
            F.count("*").alias("failures"),
        ),
        "failure-cells",
    )

    host_window = Window.partitionBy("hostname").orderBy("cell")
    idle_micros = F.unix_micros("started_at") - F.unix_micros(
        F.lag("last_at").over(host_window)
    )
    start_bucket = F.when(idle_micros <= to_micros(gap), None).otherwise(F.col("cell"))
    burst_by_bucket = (
        endpoint_buckets.groupBy("hostname", "cell")
        .agg(*time_bounds)
        .withColumn("burst", start_bucket)
        .select("hostname", "cell", F.max("burst").over(host_window).alias("burst"))
    )
    return (
        skew_join(
            endpoint_buckets,
            burst_by_bucket,
            ["hostname", "cell"],
            "inner",
            metrics["rows"],
        )
        .groupBy("hostname", "burst")
        .agg(
            *time_bounds,
            F.sum("failures").alias("failures"),
            F.count_distinct("endpoint_id").alias("endpoints"),
        )
        .drop("burst")
    )


def match_retries(attempts: DataFrame, max_delay: timedelta) -> DataFrame:
    """Match each first attempt to the next retry of the same check within ``max_delay``.

    Implements a forward as-of join by forward-filling retries in reverse chronological order.
    """
    is_first = F.col("attempt") == 1
    epoch_us = F.unix_micros("observed_at")
    with_sort_keys = attempts.select(
        "attempt_id",
        *CHECK_KEY,
        "observed_at",
        (-epoch_us).alias("age"),
        is_first.alias("is_first"),
        F.bitwise_not("attempt_id").alias("falling_id"),
        F.when(
            ~is_first, F.struct("attempt_id", (-epoch_us).alias("age"), "is_valid")
        ).alias("retry"),
    )
    is_match = F.col("age") - F.col("retry.age") <= to_micros(max_delay)
    outcome = F.when(F.col("retry.is_valid"), "recovered").otherwise("failed_again")
    return (
        forward_fill(
            with_sort_keys, CHECK_KEY, ["age", "is_first", "falling_id"], "retry"
        )
        .filter("is_first")
        .select(
            "attempt_id",
            "run_id",
            "endpoint_id",
            "observed_at",
            F.when(is_match, F.col("retry.attempt_id")).alias("retry_attempt_id"),
            F.when(is_match, outcome).otherwise("missing").alias("outcome"),
        )
    )
