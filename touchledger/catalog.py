"""Job registry for the CLI and schedulers."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from touchledger.plans import (
    attribution,
    audits,
    customers,
    data_driven,
    exchange,
    heuristics,
    ingest,
    journeys,
    maintenance,
    own_queries,
    phases,
    predictions,
    reports,
    rescoring,
    schedule,
    sketches,
    spend,
    stages,
    training,
)
from touchledger.streaming import costs, credit, sessions

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    training,
    attribution,
    rescoring,
    schedule,
    reports,
    exchange,
    audits,
    journeys,
    own_queries,
    phases,
    heuristics,
    data_driven,
    predictions,
    customers,
    spend,
    sketches,
    credit,
    sessions,
    costs,
    maintenance,
    stages,
)


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: public functions in ``JOB_MODULES`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters)) == "spark"
    }
