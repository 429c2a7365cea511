"""Probe endpoints over the live network or replay recorded responses."""

from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from certfleet.functions.hostnames import normalize_dns_name
from certfleet.functions.times import timestamp_lit
from certfleet.operators.skew import skew_join
from certfleet.operators.verdicts import with_validity
from certfleet.sources import tls
from certfleet.sources.schemas import DISTINGUISHED_NAME
from certfleet.sources.tables import column_names

cloudpickle.register_pickle_by_value(tls)

TIMEOUT_MS = 5_000
MAX_ATTEMPTS = 2

# Errors that RecordedNetwork returns for unrecorded endpoints and responses past the timeout.
UNKNOWN_ENDPOINT = "Name or service not known"
TIMED_OUT = "timed out"

PROBE_SCHEMA = f"""
    endpoint_id bigint, hostname string, port int, attempt int, observed_at timestamp,
    elapsed_ms int, not_before string, not_after string, issuer {DISTINGUISHED_NAME},
    subject {DISTINGUISHED_NAME}, serial_number string, alt_names array<string>, error string
"""

_ENDPOINTS_PER_TASK = 10_000
_ENDPOINT_COLUMNS = ("endpoint_id", "hostname", "port")
_ADDRESS_COLUMNS = ("hostname", "port")
_CERTIFICATE_COLUMNS = ("not_before", "not_after", "issuer", "subject")


class Network(Protocol):
    """Interface for backends that probe endpoints."""

    def probe(self, hosts: DataFrame) -> DataFrame:
        """Probe each ``(endpoint_id, hostname, port)`` row, retrying once on failure.

        Returns one ``PROBE_SCHEMA`` row per attempt. Duplicate and malformed endpoints are probed
        like any other. Every action on the result reruns the probes, so materialize it before use.
        """


@dataclass(frozen=True)
class LiveNetwork:
    """Backend that probes live endpoints from the executors.

    Probing is I/O-bound, so tasks are sized by endpoint count instead of bytes, and each keeps
    ``connections_per_task`` probes in flight. Unless ``tasks`` is set, there is one task per core,
    or more to keep tasks short, so that a lost executor costs minutes of probing rather than hours.
    Disable speculative execution, since a duplicate task opens duplicate connections.

    Each hostname's endpoints are hashed into ``connections_per_host`` buckets, called lanes. A lane
    is probed sequentially by one task, which caps concurrent connections to a shared gateway
    regardless of cluster size.
    """

    timeout_ms: int = TIMEOUT_MS
    connections_per_task: int = 128
    connections_per_host: int = 64
    tasks: int | None = None
    fetch: tls.Fetch = tls.fetch_certificate

    def probe(self, hosts: DataFrame) -> DataFrame:
        """See ``Network.probe``."""
        schema = StructType.fromDDL(PROBE_SCHEMA)
        prober = tls.BatchProber(
            to_arrow_schema(schema),
            self.fetch,
            self.timeout_ms / 1000,
            MAX_ATTEMPTS,
            self.connections_per_task,
        )
        num_cores = hosts.sparkSession.sparkContext.defaultParallelism
        num_tasks = self.tasks or max(num_cores, hosts.count() // _ENDPOINTS_PER_TASK)
        lane_index = F.pmod(F.xxhash64("endpoint_id"), F.lit(self.connections_per_host))
        lane = F.xxhash64(normalize_dns_name(F.col("hostname")), lane_index).alias(
            "lane"
        )
        partitioned_hosts = hosts.select(*_ENDPOINT_COLUMNS, lane).repartition(
            num_tasks, "lane"
        )
        return partitioned_hosts.mapInArrow(prober.probe_batches, schema)


@dataclass(frozen=True)
class RecordedNetwork:
    """Backend that replays responses from ``recorded_at``, keyed by hostname, port and attempt.

    Probing is implemented as a join. Responses are computed once per address, however many
    endpoints share that address.
    """

    replies: DataFrame
    recorded_at: datetime
    timeout_ms: int = TIMEOUT_MS

    def probe(self, hosts: DataFrame) -> DataFrame:
        """See ``Network.probe``."""
        joined_df = skew_join(
            hosts.select(*_ENDPOINT_COLUMNS),
            self._conversations(hosts),
            _ADDRESS_COLUMNS,
        )
        num_attempts = F.when(F.col("first.is_valid"), 1).otherwise(MAX_ATTEMPTS)
        attempts = joined_df.withColumn(
            "attempt", F.explode(F.sequence(F.lit(1), num_attempts))
        )

        response = F.when(F.col("attempt") == 1, F.col("first")).otherwise(
            F.col("second")
        )
        error = (
            F.when(F.col("hostname").isNull(), tls.MISSING_HOSTNAME)
            .when(response.isNull(), UNKNOWN_ENDPOINT)
            .otherwise(response["error"])
        )
        return attempts.withColumns(
            {
                **{
                    name: response[name]
                    for name in ("elapsed_ms", *_CERTIFICATE_COLUMNS)
                },
                "observed_at": timestamp_lit(self.recorded_at),
                "serial_number": F.lit(None).cast("string"),
                "alt_names": F.lit(None).cast("array<string>"),
                "error": error,
            }
        ).select(column_names(PROBE_SCHEMA))

    def _conversations(self, hosts: DataFrame) -> DataFrame:
        """Pivot the first and second recorded responses into one row per requested address."""
        matched_df = self.replies.join(
            hosts.select(*_ADDRESS_COLUMNS).distinct(),
            list(_ADDRESS_COLUMNS),
            "left_semi",
        )
        within_timeout = F.col("delay_ms") <= self.timeout_ms
        responses = matched_df.withColumns(
            {
                **{
                    name: F.when(within_timeout, F.col(name))
                    for name in _CERTIFICATE_COLUMNS
                },
                "error": F.when(within_timeout, F.col("error")).otherwise(TIMED_OUT),
                "elapsed_ms": F.least("delay_ms", F.lit(self.timeout_ms)),
            }
        )
        response = F.struct("is_valid", "elapsed_ms", *_CERTIFICATE_COLUMNS, "error")

        def get_response(attempt: int) -> Column:
            return F.any_value(F.when(F.col("attempt") == attempt, response), True)

        return (
            with_validity(responses)
            .groupBy(*_ADDRESS_COLUMNS)
            .agg(get_response(1).alias("first"), get_response(2).alias("second"))
        )
