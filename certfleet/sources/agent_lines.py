"""Ingestion of JSON lines sent by probe agents in private networks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from certfleet.functions.certificates import issuer_organization, subject_common_name
from certfleet.functions.strict_json import (
    CORRUPT_RECORD_FIELD,
    is_null_or_type,
    is_json_object,
    json_type,
    parse_fields,
)
from certfleet.functions.times import parse_iso_timestamp
from certfleet.sources.schemas import DISTINGUISHED_NAME
from certfleet.sources.tables import ParquetTable
from certfleet.sources.workspace import materialize

ACCEPTED = "accepted"

# Expected JSON type pattern for each declared field of a line and its "cert" object.
# A distinguished name is a list of lists of [key, value] pairs. Nulls are allowed at any depth.
_NAME_TYPE = "ARRAY<(?:VOID|ARRAY<(?:VOID|ARRAY<(?:VOID|STRING)>)>)>"
_LINE_FIELDS = {
    "hostname": "STRING",
    "port": "BIGINT",
    "observed_at": "STRING",
    "error": "STRING",
}
_CERT_FIELDS = {
    "notBefore": "STRING",
    "notAfter": "STRING",
    "issuer": _NAME_TYPE,
    "subject": _NAME_TYPE,
}
_CERT_SCHEMA = f"cert struct<{', '.join(f'{name}: variant' for name in _CERT_FIELDS)}>"
_LINE_SCHEMA = ", ".join([*(f"{name} variant" for name in _LINE_FIELDS), _CERT_SCHEMA])

_ATTEMPTS_SCHEMA = f"""
    line_id bigint, agent string, hostname string, port int, observed_at timestamp,
    has_certificate boolean, not_before string, not_after string, issuer {DISTINGUISHED_NAME},
    subject {DISTINGUISHED_NAME}, error string
"""
_QUARANTINE_SCHEMA = "line_id bigint, agent string, payload string, outcome string"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a validation ``outcome``.

    The outcome is ``malformed`` if the line is not exactly one JSON object, ``bad_field`` if
    ``observed_at`` is missing or invalid or a declared field has the wrong type, and ``accepted``
    otherwise. Typed columns are only meaningful for accepted lines. Undeclared fields are ignored.
    """
    line, cert = F.col("line"), F.col("line.cert")
    fields = {name: line[name] for name in _LINE_FIELDS}
    fields |= {name: cert[name] for name in _CERT_FIELDS}
    raw_dn_type = "array<array<array<string>>>"
    typed_lines = lines.withColumn(
        "line", parse_fields(F.col("payload"), _LINE_SCHEMA)
    ).withColumns(
        {
            "hostname": fields["hostname"].try_cast("string"),
            "port": fields["port"].try_cast("int"),
            "observed_at": parse_iso_timestamp(
                fields["observed_at"].try_cast("string")
            ),
            "error": fields["error"].try_cast("string"),
            "has_certificate": cert.isNotNull(),
            "not_before": fields["notBefore"].try_cast("string"),
            "not_after": fields["notAfter"].try_cast("string"),
            "issuer": fields["issuer"].try_cast(raw_dn_type),
            "subject": fields["subject"].try_cast(raw_dn_type),
        }
    )

    port_is_int_or_null = F.col("port").isNotNull() | (
        json_type(fields["port"]) == "VOID"
    )
    is_valid = (
        line[CORRUPT_RECORD_FIELD].isNull()
        & F.col("observed_at").isNotNull()
        & port_is_int_or_null
    )
    for name, type_pattern in (_LINE_FIELDS | _CERT_FIELDS).items():
        is_valid &= is_null_or_type(fields[name], type_pattern)
    is_valid &= _contains_only_pairs(F.col("issuer")) & _contains_only_pairs(
        F.col("subject")
    )

    outcome = F.when(~is_json_object(F.col("payload")), "malformed").when(
        is_valid, ACCEPTED
    )
    return typed_lines.withColumns(
        {
            "outcome": outcome.otherwise("bad_field"),
            "issuer": _to_distinguished_name(F.col("issuer")),
            "subject": _to_distinguished_name(F.col("subject")),
        }
    ).drop("line")


def get_accepted_attempts(lines: DataFrame) -> DataFrame:
    """Return accepted lines as typed attempts, deduplicated by ``line_id``."""
    parsed_lines = parse_lines(lines.dropDuplicates(["line_id"])).drop("payload")
    # Materialize so Spark does not re-parse each line for every field the filter references.
    return (
        materialize(parsed_lines, "agent-lines")
        .filter(F.col("outcome") == ACCEPTED)
        .drop("outcome")
    )


class AgentLineStore:
    """Stores accepted lines as typed rows in ``attempts/`` and rejected ones in ``quarantine/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.attempts = ParquetTable(spark, f"{path}/attempts", _ATTEMPTS_SCHEMA)
        self.quarantine = ParquetTable(spark, f"{path}/quarantine", _QUARANTINE_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Append lines whose ``line_id`` is not already stored, parsing each only once."""
        new_lines = self.attempts.unseen(lines, "line_id").join(
            self.quarantine.read().select("line_id"), "line_id", "left_anti"
        )
        is_accepted = F.col("outcome") == ACCEPTED
        parsed_lines = parse_lines(new_lines).withColumn(
            "payload", F.when(~is_accepted, F.col("payload"))
        )
        parsed_lines = materialize(parsed_lines, "agent-lines")
        self.attempts.append(parsed_lines.filter(is_accepted))
        self.quarantine.append(parsed_lines.filter(~is_accepted))

    def outcomes(self) -> DataFrame:
        """Return the outcome of every stored line, with parsed fields for accepted lines."""
        has_certificate = F.col("has_certificate")
        accepted_lines = self.attempts.read().select(
            "line_id",
            F.lit(ACCEPTED).alias("outcome"),
            "hostname",
            "port",
            "observed_at",
            "not_before",
            "not_after",
            F.when(has_certificate, issuer_organization(F.col("issuer"))).alias(
                "cert_issuer"
            ),
            F.when(has_certificate, subject_common_name(F.col("subject"))).alias(
                "cert_subject"
            ),
            "error",
        )
        rejected_lines = self.quarantine.read().select("line_id", "outcome")
        return accepted_lines.unionByName(rejected_lines, allowMissingColumns=True)


def _contains_only_pairs(raw_dn: Column) -> Column:
    has_invalid_pair = F.exists(
        raw_dn, lambda rdn: F.exists(rdn, lambda pair: F.array_size(pair) != 2)
    )
    return ~has_invalid_pair.eqNullSafe(True)


def _to_distinguished_name(raw_dn: Column) -> Column:
    def to_attribute(pair: Column) -> Column:
        return F.struct(F.get(pair, 0).alias("key"), F.get(pair, 1).alias("value"))

    return F.transform(raw_dn, lambda rdn: F.transform(rdn, to_attribute))
