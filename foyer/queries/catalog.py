"""Registry of the built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from foyer.queries import (
    customers,
    dimensions,
    facts,
    governance,
    ingest,
    insights,
    marts,
    quality,
    reports,
    warehouse,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for package in (
        ingest,
        dimensions,
        customers,
        facts,
        marts,
        warehouse,
        reports,
        quality,
        governance,
        insights,
    )
    for name, job in vars(package).items()
    if inspect.isfunction(job)
    and job.__module__ == package.__name__
    and not name.startswith("_")
}
