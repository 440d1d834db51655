"""Registry of the jobs that run on a directory of raw tables, keyed by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_JOBS: dict[str, Callable[..., DataFrame]] = {}
_PACKAGES = ("plans", "analytics", "models", "streaming")


def job[Job: Callable[..., DataFrame]](function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` and optional parameters by name, and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Import all job modules and return the registered jobs, sorted by name."""
    for package_name in _PACKAGES:
        package = importlib.import_module(f"filingworks.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
