"""Hostname validation and domain name helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_HOSTNAME_LENGTH = 253
MAX_PORT = 65_535

# One to 63 ASCII letters, digits or hyphens, with no leading or trailing hyphen.
_LABEL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9-]{0,62}+(?<!-)"
_HOSTNAME_PATTERN = rf"\A{_LABEL_PATTERN}(?:\.{_LABEL_PATTERN})*+\n?\z"


def is_valid_hostname(hostname: Column) -> Column:
    """Return whether a hostname is well-formed, ignoring one trailing newline. Never null."""
    length = F.octet_length(hostname) - hostname.endswith("\n").cast("int")
    return F.when(
        length <= MAX_HOSTNAME_LENGTH, hostname.rlike(_HOSTNAME_PATTERN)
    ).otherwise(False)


def is_valid_port(port: Column) -> Column:
    """Return whether a number is a valid TCP destination port. Never null."""
    return F.coalesce(port.between(1, MAX_PORT), F.lit(False))


def normalize_dns_name(name: Column) -> Column:
    """Lowercase a DNS name and strip its trailing dot for comparison."""
    without_dot = F.substring(name, 1, F.length(name) - 1)
    return F.lower(F.when(name.endswith("."), without_dot).otherwise(name))


def parent_domain(name: Column) -> Column:
    """Return the name without its first label, or null if it has no dot or starts with one."""
    dot_position = F.instr(name, ".")
    return F.when(dot_position > 1, F.substr(name, dot_position + 1))


def covering_wildcard(name: Column) -> Column:
    """Return the wildcard name that matches this name, or null if there is none."""
    return F.concat(F.lit("*."), parent_domain(name))


def domain_and_ancestors(domain: Column) -> Column:
    """Return an array of the domain and all its parent domains."""
    depths = F.sequence(F.lit(1), label_count(domain))
    return F.transform(
        depths,
        lambda depth: F.call_function("substring_index", domain, F.lit("."), -depth),
    )


def label_count(name: Column) -> Column:
    """Count the dot-separated labels in a name."""
    return F.array_size(F.split(name, r"\."))
