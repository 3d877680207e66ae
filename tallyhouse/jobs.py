"""Registry of jobs that run on a data directory: the public functions of the `queries` modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.analytics import queries as analytics
from tallyhouse.cleaning import queries as cleaning
from tallyhouse.marts import queries as marts
from tallyhouse.models import queries as models
from tallyhouse.plans import queries as plans
from tallyhouse.quality import queries as quality
from tallyhouse.risk import queries as risk
from tallyhouse.star import queries as star

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (cleaning, star, marts, plans, quality, analytics, risk, models)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_description(name: str) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(JOBS[name]).splitlines()[0]


def writes_tables(name: str) -> bool:
    """Check whether a job writes to a warehouse, as indicated by an `out` parameter."""
    return "out" in inspect.signature(JOBS[name]).parameters
