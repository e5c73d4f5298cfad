"""Discover the library's jobs and index them by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

JOB_PACKAGES = ("threadlens.plans", "threadlens.streaming", "threadlens.models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``JOB_PACKAGES`` that take ``(spark, data_dir, ...)``."""
    jobs = {}
    for package in map(importlib.import_module, JOB_PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
