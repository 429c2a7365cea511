"""Validate, normalize and update the endpoint list."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.hostnames import (
    normalize_dns_name,
    is_valid_hostname,
    is_valid_port,
)
from certfleet.operators.skew import first_per_group, skew_join
from certfleet.sources import schemas
from certfleet.sources.tables import ParquetTable
from certfleet.sources.upsert_table import UpsertTable
from certfleet.sources.workspace import materialize

UPSERT = "upsert"
DELETE = "delete"

_WHITESPACE = " \t\r\n"
_HOST_PORT_PATTERN = r"\A[^:]*:[0-9]{1,5}\z"
_STORED_HOSTS_SCHEMA = """
    endpoint_id bigint, hostname string, port int, team string, environment string,
    changed_at timestamp, change_id bigint
"""


def audit_hostnames(hosts: DataFrame) -> DataFrame:
    """Flag whether each endpoint has a well-formed hostname."""
    is_valid = is_valid_hostname(F.col("hostname"))
    return hosts.select("endpoint_id", "hostname", is_valid.alias("hostname_ok"))


def normalize_addresses(hosts: DataFrame) -> DataFrame:
    """Add ``clean_hostname`` and ``clean_port``, parsed from an untrimmed hostname or URL."""
    stripped = F.regexp_replace(
        F.lower(F.btrim("hostname", F.lit(_WHITESPACE))), r"\Ahttps?://", ""
    )
    address = F.col("_address")
    has_port = address.contains(":") & address.rlike(_HOST_PORT_PATTERN)
    name = F.when(has_port, F.substring_index(address, ":", 1)).otherwise(address)
    port = F.when(has_port, F.substring_index(address, ":", -1).try_cast("int"))
    return (
        hosts.withColumn("_address", F.substring_index(stripped, "/", 1))
        .withColumns(
            {
                "clean_hostname": normalize_dns_name(name),
                "clean_port": F.coalesce(port, "port"),
            }
        )
        .drop("_address")
    )


def classify_hosts(hosts: DataFrame) -> DataFrame:
    """Normalize and validate the host list, assigning each row an ``outcome``.

    The outcome is ``bad_hostname``, ``bad_port``, ``kept`` or ``duplicate``. For valid rows,
    ``kept_id`` is the lowest endpoint ID with the same normalized hostname and port.
    """
    key_columns = ["clean_hostname", "clean_port"]
    error = F.when(~is_valid_hostname(F.col("clean_hostname")), "bad_hostname").when(
        ~is_valid_port(F.col("clean_port")), "bad_port"
    )
    normalized = materialize(
        normalize_addresses(hosts).withColumn("outcome", error), "repaired-hosts"
    )
    canonical_ids = (
        normalized.filter(F.col("outcome").isNull())
        .groupBy(*key_columns)
        .agg(F.min("endpoint_id").alias("kept_id"))
    )
    dedup_outcome = F.when(F.col("endpoint_id") == F.col("kept_id"), "kept").otherwise(
        "duplicate"
    )
    return skew_join(normalized, canonical_ids, key_columns).withColumn(
        "outcome", F.coalesce("outcome", dedup_outcome)
    )


def get_clean_hosts(classified: DataFrame) -> DataFrame:
    """Return valid, deduplicated hosts with normalized addresses from ``classify_hosts`` output."""
    return (
        classified.filter(F.col("outcome") == "kept")
        .withColumns({"hostname": F.col("clean_hostname"), "port": F.col("clean_port")})
        .drop("clean_hostname", "clean_port", "outcome", "kept_id")
    )


def get_rejected_hosts(classified: DataFrame) -> DataFrame:
    """Return invalid rows from ``classify_hosts`` output with their original values and outcome."""
    return classified.filter(F.col("kept_id").isNull()).drop(
        "clean_hostname", "clean_port", "kept_id"
    )


def change_kind() -> Column:
    """Return ``change_type`` trimmed and lowercased, or an empty string if it is null."""
    return F.coalesce(F.lower(F.trim("change_type")), F.lit(""))


class HostListStore:
    """A persistent host list updated from a change feed.

    The latest change per endpoint takes precedence regardless of arrival order. Deletes are kept
    as tombstones, so an older, late-arriving upsert cannot restore a deleted endpoint.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._latest_first = [
            F.desc_nulls_last("changed_at"),
            F.desc_nulls_last("change_id"),
        ]
        self._hosts = UpsertTable(
            spark,
            f"{path}/hosts",
            _STORED_HOSTS_SCHEMA,
            ["endpoint_id"],
            self._latest_first,
        )
        self.quarantine = ParquetTable(
            spark, f"{path}/quarantine", schemas.HOST_CHANGES
        )

    def read(self) -> DataFrame:
        """Return the current host list. ``changed_at`` is null for endpoints that never changed."""
        return self._hosts.read().drop("change_id")

    def load(self, hosts: DataFrame) -> None:
        """Load a baseline host list. Any change takes precedence over these rows."""
        self._hosts.upsert(
            hosts.withColumns(
                {
                    "changed_at": F.lit(None).cast("timestamp"),
                    "change_id": F.lit(None).cast("long"),
                }
            )
        )

    def apply(self, changes: DataFrame) -> None:
        """Apply upserts and deletes, and quarantine changes of any other type."""
        is_supported = change_kind().isin(UPSERT, DELETE)
        self.quarantine.append(
            self.quarantine.unseen(changes.filter(~is_supported), "change_id")
        )
        latest = first_per_group(
            changes.filter(is_supported), ["endpoint_id"], self._latest_first
        )
        self._hosts.upsert(latest, deleted=change_kind() == DELETE)
