"""Discovery of jobs that run on a data folder, defined as `run_<job>(spark, data_dir)`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "sources", "archive", "analytics", "streaming", "models")


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by `<package>.<job>`."""
    jobs = {}
    for package in _PACKAGES:
        for module_info in pkgutil.iter_modules(
            importlib.import_module(f"trendlens.{package}").__path__
        ):
            module = importlib.import_module(f"trendlens.{package}.{module_info.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith("run_") and function.__module__ == module.__name__:
                    jobs[f"{package}.{name.removeprefix('run_')}"] = function
    return jobs
