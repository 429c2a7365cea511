"""Classification of failed attempts by error message."""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from certfleet.functions.hostnames import is_valid_hostname
from certfleet.functions.vocabulary import (
    CERT_ERROR,
    EXPIRED,
    EXPIRING_SOON,
    INPUT_ERROR,
    INVALID,
    NETWORK_ERROR,
    UNKNOWN_ERROR,
    VALID,
)


class FailureKind(NamedTuple):
    """A failure reason, its category and the error message phrases that identify it."""

    reason: str
    category: str
    phrases: tuple[str, ...] = ()


# Failure kinds, in order of precedence.
INVALID_HOSTNAME = FailureKind("Invalid Hostname", INPUT_ERROR)
NONEXISTENT_DOMAIN = FailureKind(
    "Nonexistent Domain", INPUT_ERROR, ("name or service not known",)
)
UNREACHABLE = FailureKind("Unreachable", NETWORK_ERROR, ("timed out", "refused"))
EXPIRED_CERTIFICATE = FailureKind("Expired", CERT_ERROR, ("certificate has expired",))
SELF_SIGNED = FailureKind("Self-signed", CERT_ERROR, ("self signed",))
WRONG_HOSTNAME = FailureKind(
    "Wrong Hostname", CERT_ERROR, ("hostname mismatch", "doesn't match")
)
UNTRUSTED_ROOT = FailureKind(
    "Untrusted Root", CERT_ERROR, ("certificate verify failed",)
)
FETCH_FAILED = FailureKind("Fetch Failed", UNKNOWN_ERROR)

_PHRASE_MATCHED_KINDS = (
    NONEXISTENT_DOMAIN,
    UNREACHABLE,
    EXPIRED_CERTIFICATE,
    SELF_SIGNED,
    WRONG_HOSTNAME,
    UNTRUSTED_ROOT,
)

# Keywords for matching free-text statuses. Order matters because "invalid" contains "valid".
_STATUS_BY_KEYWORD = {
    "invalid": INVALID,
    "expired": EXPIRED,
    "expiring": EXPIRING_SOON,
    "valid": VALID,
}


def failure_reason(hostname: Column, lowercase_error: Column) -> Column:
    """Return the failure reason. An invalid hostname takes precedence over the error message."""
    reason = F.when(~is_valid_hostname(hostname), INVALID_HOSTNAME.reason)
    for kind in _PHRASE_MATCHED_KINDS:
        reason = reason.when(_contains_any(lowercase_error, kind.phrases), kind.reason)
    return reason.otherwise(FETCH_FAILED.reason)


def is_unclassified_error(hostname: Column, error: Column) -> Column:
    """Return whether an error is present but matches no rule. Cheaper than ``failure_reason``."""
    phrases = [phrase for kind in _PHRASE_MATCHED_KINDS for phrase in kind.phrases]
    return ~_contains_any(F.lower(error), phrases) & is_valid_hostname(hostname)


def failure_category(reason: Column) -> Column:
    """Map a ``failure_reason`` to its issue category."""
    category = F.when(reason == INVALID_HOSTNAME.reason, INVALID_HOSTNAME.category)
    for kind in _PHRASE_MATCHED_KINDS:
        category = category.when(reason == kind.reason, kind.category)
    return category.otherwise(FETCH_FAILED.category)


def failure_status(reason: Column) -> Column:
    """Map a failure reason to a status: expired for an expired certificate, otherwise invalid."""
    return F.when(reason == EXPIRED_CERTIFICATE.reason, EXPIRED).otherwise(INVALID)


def standard_status(wording: Column) -> Column:
    """Normalize a free-text status to one of the four standard values, defaulting to invalid."""
    text = F.lower(wording)
    matches = [
        F.when(text.contains(word), status)
        for word, status in _STATUS_BY_KEYWORD.items()
    ]
    return F.coalesce(*matches, F.lit(INVALID))


def error_template(hostname: Column, error: Column) -> Column:
    """Lowercase an error message, mask its hostname and numbers, and collapse whitespace."""
    lowercase_host = F.coalesce(F.lower(hostname), F.lit(""))
    masked = F.replace(F.lower(error), lowercase_host, F.lit("<host>"))
    return F.trim(
        F.regexp_replace(F.regexp_replace(masked, "[0-9]+", "#"), r"[ \t\r\n]+", " ")
    )


def template_words(template: Column) -> Column:
    """Tokenize an ``error_template`` into distinct Unicode words, excluding placeholders."""
    text = F.replace(template, F.lit("<host>"), F.lit(" "))
    return F.array_distinct(F.regexp_extract_all(text, F.lit(r"\p{L}+"), 0))


def _contains_any(text: Column, phrases: Sequence[str]) -> Column:
    return reduce(or_, map(text.contains, phrases))
