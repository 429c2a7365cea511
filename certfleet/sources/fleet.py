"""Input tables for a fleet."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from certfleet.sources import schemas


@dataclass(frozen=True)
class Fleet:
    """Reader for the input tables, each a Parquet file or directory named ``<table>.parquet``."""

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        """Return the storage path of a table."""
        return f"{self.data_dir}/{table}.parquet"

    def hosts(self) -> DataFrame:
        """Read the endpoints to probe, one row per ``endpoint_id``, as entered by their owners."""
        return self._read("host_list", schemas.HOST_LIST)

    def host_changes(self) -> DataFrame:
        """Read the changes that have not yet been applied to the host list."""
        return self._read("host_changes", schemas.HOST_CHANGES)

    def replies(self) -> DataFrame:
        """Read the recorded endpoint responses, which can be replayed instead of live probes."""
        return self._read("endpoint_replies", schemas.ENDPOINT_REPLIES)

    def runs(self) -> DataFrame:
        """Read the probe runs, one row per run. Table size is independent of fleet size."""
        return self._read("probe_runs", schemas.PROBE_RUNS)

    def attempts(self) -> DataFrame:
        """Read the connection attempt log. Rows with the same ``attempt_id`` are duplicates."""
        return self._read("probe_attempts", schemas.PROBE_ATTEMPTS)

    def result_archive(self) -> DataFrame:
        """Read the archived results of earlier runs whose attempts were not retained."""
        return self._read("result_archive", schemas.RESULTS)

    def agent_lines(self) -> DataFrame:
        """Read the raw JSON lines from probe agents in isolated networks."""
        return self._read("agent_lines", schemas.AGENT_LINES)

    def ca_certs(self) -> DataFrame:
        """Read the CA certificates. Table size is independent of fleet size."""
        return self._read("ca_certs", schemas.CA_CERTS)

    def dns_records(self) -> DataFrame:
        """Read the DNS records for the endpoints."""
        return self._read("dns_records", schemas.DNS_RECORDS)

    def triage_labels(self) -> DataFrame:
        """Read the causes that operators assigned to some failed attempts, one row per attempt."""
        return self._read("triage_labels", schemas.TRIAGE_LABELS)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table))
