"""Certificate date and name parsing, and expiry classification."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from certfleet.functions.times import MICROS_PER_SECOND, SECONDS_PER_DAY, floor_div
from certfleet.functions.vocabulary import EXPIRED, EXPIRING_SOON, NOT_AVAILABLE, VALID

DEFAULT_EXPIRY_THRESHOLD = 30

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
# OpenSSL's exact output format, e.g. "Feb  1 12:00:00 2024 GMT".
_FIXED_WIDTH_DATE = r"\A[A-Z][a-z][a-z] [ 0-9]\d \d\d:\d\d:\d\d [1-9]\d\d\d GMT\z"
# The same five fields, allowing any case and spacing, one or two digits, and GMT or UTC.
_FREE_FORM_DATE = (
    r"(?i)\A([a-z]{3}) +(\d\d?) +(\d\d?:\d\d?:\d\d?) +((?!0000)\d{4}) +(?:GMT|UTC)\z"
)


def parse_certificate_date(text: Column) -> Column:
    """Parse a certificate validity date to epoch seconds, or null if malformed or invalid.

    Nearly all dates use OpenSSL's fixed-width format and are parsed by position, which is twice
    as fast as the pattern-based fallback.
    """
    by_position = F.concat(
        F.substring(text, 17, 4),
        F.lit("-"),
        F.find_in_set(F.substring(text, 1, 3), F.lit(_MONTHS)).cast("string"),
        F.lit("-"),
        F.ltrim(F.substring(text, 5, 11)),
        F.lit("Z"),
    ).try_cast("timestamp")
    by_pattern = F.try_to_timestamp(
        F.regexp_replace(text, _FREE_FORM_DATE, "$1 $2 $3 $4 Z"),
        F.lit("MMM d H:m:s yyyy X"),
    )
    return F.unix_seconds(
        F.when(text.rlike(_FIXED_WIDTH_DATE), by_position).when(
            text.rlike(_FREE_FORM_DATE), by_pattern
        )
    )


def days_until_expiry(not_after_s: Column, as_of: Column) -> Column:
    """Return the 24-hour days from ``as_of`` to expiry, rounded down (-1 just after expiry)."""
    remaining_micros = not_after_s * MICROS_PER_SECOND - F.unix_micros(as_of)
    return floor_div(remaining_micros, SECONDS_PER_DAY * MICROS_PER_SECOND).cast("int")


def validate_threshold(days: object) -> float:
    """Return an expiry threshold unchanged, or raise if it is not a finite number."""
    if (
        isinstance(days, bool)
        or not isinstance(days, (int, float))
        or not math.isfinite(days)
    ):
        raise ValueError(f"expiry_threshold must be a number of days, not {days!r}")
    return days


def expiry_status(days: Column, threshold: Column | float) -> Column:
    """Classify a fetched certificate by its ``days_until_expiry``. The threshold is inclusive."""
    if not isinstance(threshold, Column):
        threshold = validate_threshold(threshold)
    return (
        F.when(days < 0, EXPIRED)
        .when(days <= threshold, EXPIRING_SOON)
        .otherwise(VALID)
    )


def dn_attribute(dn: Column, key: str) -> Column:
    """Extract an attribute from a distinguished name, or return ``N/A`` if it is missing.

    Only the first attribute of each relative distinguished name (RDN) is read. If several match,
    the last one is returned.
    """
    matches = F.filter(dn, lambda rdn: F.get(rdn, 0)["key"] == key)
    value = F.get(F.try_element_at(matches, F.lit(-1)), 0)["value"]
    return F.coalesce(value, F.lit(NOT_AVAILABLE))


def issuer_organization(issuer: Column) -> Column:
    """Return the issuer's organization name, or ``N/A``."""
    return dn_attribute(issuer, "organizationName")


def subject_common_name(subject: Column) -> Column:
    """Return the subject's common name, or ``N/A``."""
    return dn_attribute(subject, "commonName")
