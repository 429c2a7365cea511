"""Aggregate expressions shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from certfleet.functions.vocabulary import FAILURE_COLUMNS, STATUS_COLUMNS


def status_counts() -> list[Column]:
    """Return a count expression for each ``cert_status`` value."""
    return _counts(F.col("cert_status"), STATUS_COLUMNS)


def failure_counts() -> list[Column]:
    """Return a count expression for each failure category in ``issue_category``."""
    return _counts(F.col("issue_category"), FAILURE_COLUMNS)


def sum_if(condition: Column, value: Column) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))


def _counts(column: Column, aliases: dict[str, str]) -> list[Column]:
    return [F.count_if(column == value).alias(name) for value, name in aliases.items()]
