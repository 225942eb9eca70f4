"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetfit.plans import (
    cycle,
    dispatch,
    failures,
    forecasting,
    history,
    inventory,
    load,
    migration,
    placement,
    rebalancing,
    reports,
    streams,
)

JOB_MODULES = (
    cycle,
    inventory,
    load,
    placement,
    dispatch,
    rebalancing,
    migration,
    failures,
    history,
    forecasting,
    reports,
    streams,
)

# Every public function defined in a job module is registered as a job.
JOB_REGISTRY: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
