"""Streaming job that probes endpoints as soon as they are added or updated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.certificates import (
    DEFAULT_EXPIRY_THRESHOLD,
    validate_threshold,
)
from certfleet.operators.host_list import UPSERT, change_kind
from certfleet.operators.probing import Network
from certfleet.operators.skew import first_per_group
from certfleet.operators.verdicts import VERDICT_COLUMNS, grade_attempts
from certfleet.sources.pruning import build_range_filter
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize
from certfleet.streaming.job import StreamJob

_VERDICTS_SCHEMA = """
    change_id bigint, endpoint_id bigint, hostname string, port int, is_valid boolean,
    cert_issuer string, cert_subject string, valid_from string, valid_to string,
    days_to_expiry int, cert_status string, issue_category string, error_message string,
    alert_type string
"""


class NewHostProbeStream(StreamJob):
    """Probe each upsert in a stream of host changes and store its verdict.

    The verdicts table is the job's only state: a change already recorded there is never probed
    again, even if the checkpoint is lost.
    """

    input_columns = ("change_id", "endpoint_id", "change_type", "hostname", "port")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        network: Network,
        expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._network = network
        self._expiry_threshold = validate_threshold(expiry_threshold)
        self._verdicts = ParquetTable(spark, f"{folder}/verdicts", _VERDICTS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        upserts = stream.filter(change_kind() == UPSERT)
        return upserts.select("change_id", "endpoint_id", "hostname", "port")

    def absorb(self, batch: DataFrame) -> None:
        unprocessed = self._verdicts.unseen(
            batch, "change_id", build_range_filter(batch.select("change_id"))
        )
        changes = materialize(unprocessed, "new-hosts")
        # An endpoint can change twice in one batch, so key each probe by its change ID.
        targets = changes.withColumn("endpoint_id", F.col("change_id"))
        attempts = materialize(self._network.probe(targets), "new-host-attempts")
        graded_attempts = grade_attempts(
            attempts.withColumnRenamed("endpoint_id", "change_id"),
            self._expiry_threshold,
        )
        # A probe stops retrying after its first success, so the last attempt gives the verdict.
        final_attempts = first_per_group(
            graded_attempts, ["change_id"], [F.desc("attempt")]
        )
        verdicts = final_attempts.select("change_id", *VERDICT_COLUMNS)
        self._verdicts.append(changes.join(verdicts, "change_id"))

    def result(self) -> DataFrame:
        return self._verdicts.read()
