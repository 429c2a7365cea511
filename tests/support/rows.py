"""Helpers for building small test tables. All test names, certificates and errors are synthetic."""

from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from certfleet.operators.verdicts import assess
from certfleet.sources import schemas

NOW = datetime(2024, 2, 1, 12, tzinfo=timezone.utc)
DAY = timedelta(days=1)
MINUTE = timedelta(minutes=1)
SECOND = timedelta(seconds=1)
MICROSECOND = timedelta(microseconds=1)

TIMEOUT_ERROR = "timed out"
CERT_EXPIRED_ERROR = "certificate verify failed: certificate has expired"
DNS_ERROR = "[Errno -2] Name or service not known"

TABLE_SCHEMAS = {
    "host_list": schemas.HOST_LIST,
    "host_changes": schemas.HOST_CHANGES,
    "endpoint_replies": schemas.ENDPOINT_REPLIES,
    "probe_runs": schemas.PROBE_RUNS,
    "probe_attempts": schemas.PROBE_ATTEMPTS,
    "result_archive": schemas.RESULTS,
    "agent_lines": schemas.AGENT_LINES,
    "ca_certs": schemas.CA_CERTS,
    "dns_records": schemas.DNS_RECORDS,
    "triage_labels": schemas.TRIAGE_LABELS,
}


def create_arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples in schema order or dicts whose missing columns are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_fleet(data_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write all fleet tables to data_dir as Parquet. Omitted tables are written empty."""
    for table_name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_row_counts(df: DataFrame) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(map(repr, df.toArrow().to_pylist()))


def format_certificate_date(timestamp: datetime) -> str:
    return f"{timestamp:%b} {timestamp.day:2} {timestamp:%H:%M:%S %Y} GMT"


def name(**attributes: str | None) -> list:
    """Build a distinguished name with one attribute per relative distinguished name (RDN)."""
    return [[(key, value)] for key, value in attributes.items()]


def make_certificate(
    ends: datetime = NOW + 90 * DAY,
    serial: str | None = "01",
    issuer: str = "Acme",
    subject: str = "a.example",
    lifetime: timedelta = 180 * DAY,
) -> dict:
    """Build the certificate columns of an attempt or reply record."""
    return {
        "not_before": format_certificate_date(ends - lifetime),
        "not_after": format_certificate_date(ends),
        "issuer": name(countryName="XA", organizationName=issuer),
        "subject": name(commonName=subject),
        "serial_number": serial,
        "alt_names": [subject],
    }


def make_attempt(attempt_id: int, **columns: object) -> dict:
    """Build a probe attempt record, with a valid certificate unless an error is given."""
    defaults = {
        "attempt_id": attempt_id,
        "run_id": 1,
        "endpoint_id": 1,
        "hostname": "a.example",
        "port": 443,
        "attempt": 1,
        "observed_at": NOW,
        "logged_at": columns.get("observed_at", NOW),
        "elapsed_ms": 40,
    }
    return (
        defaults
        | ({} if columns.get("error") is not None else make_certificate())
        | columns
    )


def make_attempt_history(
    outcomes: Iterable[dict | str], endpoint_id: int = 1, start: datetime = NOW
) -> list[dict]:
    """Build one attempt per daily run for an endpoint, from error messages or column overrides."""
    return [
        make_attempt(
            endpoint_id * 1000 + day,
            **{
                "run_id": day,
                "endpoint_id": endpoint_id,
                "observed_at": start + day * DAY,
            }
            | ({"error": outcome} if isinstance(outcome, str) else outcome),
        )
        for day, outcome in enumerate(outcomes)
    ]


def create_attempts_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, schemas.PROBE_ATTEMPTS, rows)


def create_checks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return assess(create_attempts_df(spark, rows))


def create_hosts_df(spark: SparkSession, rows: Iterable[dict | tuple]) -> DataFrame:
    return create_df(spark, schemas.HOST_LIST, rows)


def make_reply(hostname: str, number: int = 1, **columns: object) -> dict:
    """Build an endpoint reply record, with a valid certificate unless an error is given."""
    defaults = {"hostname": hostname, "port": 443, "attempt": number, "delay_ms": 40}
    return (
        defaults
        | ({} if columns.get("error") is not None else make_certificate())
        | columns
    )
