"""Job registry for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from certfleet.plans import (
    assessment,
    certificates,
    estimates,
    health,
    hosts,
    learning,
    monitoring,
    reporting,
    storage,
    streams,
)

_JOB_MODULES = (
    monitoring,
    assessment,
    reporting,
    hosts,
    storage,
    certificates,
    health,
    streams,
    estimates,
    learning,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
