"""Job discovery for the ``plans`` package."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from sparkmart import plans

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return this package's jobs by name: public functions taking ``spark, source_dir`` first."""
    jobs = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(importlib.import_module(module.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module.name
                and _is_job(member)
            ):
                jobs[name] = member
    return jobs


def _is_job(function: Callable) -> bool:
    first_parameters = list(inspect.signature(function).parameters)[:2]
    return first_parameters == [
        "spark",
        "source_dir",
    ] and not function.__name__.startswith("_")
