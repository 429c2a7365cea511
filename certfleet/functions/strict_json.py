"""Strict parsing of JSON objects.

``from_json`` coerces numbers to strings, accepts single quotes and ignores trailing content.
Validation must detect these cases, so fields are parsed as variants, which preserve their type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_text"
CORRUPT_RECORD_FIELD = "_unreadable"


def is_json_object(text: Column) -> Column:
    """Return whether a string is exactly one JSON object.

    The input is wrapped in an array, followed by a sentinel containing its hash. The sentinel is
    the second element only if the parser consumed the entire input as a single value.
    """
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["),
        text,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{_SENTINEL_FIELD}: string>>", _STRICT_JSON_OPTIONS
    )
    is_single_value = F.get(parsed, 1)[_SENTINEL_FIELD].eqNullSafe(
        checksum.cast("string")
    )
    return is_single_value & text.rlike(r"\A\s*\{")


def parse_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object into a struct, using a schema of variants or structs of variants.

    Missing fields are null, while JSON ``null`` becomes a variant of type ``VOID``. Fields outside
    the schema are ignored regardless of content. The extra ``CORRUPT_RECORD_FIELD`` is null unless
    a schema field is present but cannot be parsed: either a struct field is not an object, or a
    variant contains an object with duplicate keys.
    """
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": CORRUPT_RECORD_FIELD}
    return F.from_json(text, f"{schema}, {CORRUPT_RECORD_FIELD} string", options)


def json_type(value: Column) -> Column:
    """Return a variant's Spark type name, or ``VOID`` for a missing value or JSON ``null``."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def is_number(value: Column) -> Column:
    """Return whether a variant holds a JSON number. Numeric strings do not count."""
    return json_type(value).rlike(r"\A(?:BIGINT|DOUBLE|DECIMAL)")


def is_null_or_type(value: Column, type_pattern: str) -> Column:
    """Return whether a variant is missing, null, or of a type matching ``type_pattern``."""
    return json_type(value).rlike(rf"(?s)\A(?:VOID|{type_pattern})\z")
