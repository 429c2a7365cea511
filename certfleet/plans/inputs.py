"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame

from certfleet.functions.certificates import DEFAULT_EXPIRY_THRESHOLD
from certfleet.operators.runs import filter_latest_finished_run
from certfleet.operators.verdicts import assess, assess_successes
from certfleet.sources.fleet import Fleet


def load_all_checks(
    fleet: Fleet, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Load the checks from all logged runs."""
    return assess(fleet.attempts(), expiry_threshold)


def load_successful_checks(
    fleet: Fleet, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD
) -> DataFrame:
    """Load the checks that fetched a certificate, across all logged runs."""
    return assess_successes(fleet.attempts(), expiry_threshold)


def latest_run_checks(
    fleet: Fleet, expiry_threshold: float = DEFAULT_EXPIRY_THRESHOLD, skip: int = 0
) -> DataFrame:
    """Load the checks from the latest finished run, or the one ``skip`` finished runs earlier."""
    return assess(
        filter_latest_finished_run(fleet.attempts(), fleet.runs(), skip),
        expiry_threshold,
    )
