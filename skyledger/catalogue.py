"""Job discovery."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public ``(spark, data_dir)`` functions defined in the modules, excluding readers, sorted by name."""
    jobs = {}
    for module in modules:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if (
                has_job_signature
                and function.__module__ == module.__name__
                and not name.startswith(("_", "read_"))
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def import_submodules(package: ModuleType) -> list[ModuleType]:
    """Import and return the package's direct submodules."""
    return [
        import_module(module.name)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    ]
