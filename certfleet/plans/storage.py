"""Jobs for table ingestion, upserts and maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators import housekeeping
from certfleet.operators.current_status import CurrentStatus
from certfleet.operators.retention import ArchivingLog
from certfleet.operators.runs import split_into_run_batches
from certfleet.operators.verdicts import assess
from certfleet.plans.defaults import RETENTION_CUTOFF
from certfleet.sources.agent_lines import AgentLineStore
from certfleet.sources.fleet import Fleet
from certfleet.sources.workspace import new_scratch_path


def ingest_agent_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Ingest agent JSON lines into a typed table and quarantine invalid lines."""
    store = AgentLineStore(
        spark, output_dir or new_scratch_path(spark, "agent-attempts")
    )
    store.load(Fleet(spark, data_dir).agent_lines())
    return store.outcomes()


def current_status_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    batches: int = 2,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert logged runs in batches into a table of each endpoint's current verdict."""
    status_table = CurrentStatus(
        spark, output_dir or new_scratch_path(spark, "current-status")
    )
    for attempts in split_into_run_batches(Fleet(spark, data_dir).attempts(), batches):
        status_table.merge(assess(attempts, expiry_threshold))
    return status_table.read()


def compact_attempt_log(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the log, rewrite it partitioned by day, and count duplicate and late rows."""
    base_dir = output_dir or new_scratch_path(spark, "compact-log")
    return housekeeping.compact_attempt_log(Fleet(spark, data_dir).attempts(), base_dir)


def retire_old_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD,
    cutoff: datetime = RETENTION_CUTOFF,
    output_dir: str | None = None,
) -> DataFrame:
    """In a stored copy of the log, archive old checks not needed to derive status or history."""
    log = ArchivingLog(spark, output_dir or new_scratch_path(spark, "retiring-log"))
    row_count = log.take_in(Fleet(spark, data_dir).attempts())
    return log.retire(cutoff, expiry_threshold, row_count)


def migrate_result_archive(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Migrate archived results to typed dates and nulls, and quarantine invalid rows."""
    base_dir = output_dir or new_scratch_path(spark, "typed-results")
    return housekeeping.migrate_results(
        Fleet(spark, data_dir).result_archive(), base_dir
    )


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each status variant in the result archive to its canonical status."""
    return housekeeping.count_status_variants(Fleet(spark, data_dir).result_archive())
