"""Registry of the jobs that run on a data directory, keyed by name."""

import importlib
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

JOB_MODULES = (
    "rodante.ingest.queries",
    "rodante.plans.queries",
    "rodante.plans.steps",
    "rodante.incremental.queries",
    "rodante.quality.queries",
    "rodante.reports.queries",
    "rodante.estimates.queries",
    "rodante.matching.queries",
    "rodante.learning.queries",
)


def jobs(modules: Sequence[str] = JOB_MODULES) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in `modules`. Each takes a SparkSession and a data directory."""
    return {
        name: member
        for module in modules
        for name, member in vars(importlib.import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
