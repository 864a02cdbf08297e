"""Signature-based discovery of jobs whose only input is a data directory."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TableJob = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "audits",
    "reports",
    "models",
    "maintenance",
    "streaming",
    "steps",
)


def table_jobs() -> dict[str, TableJob]:
    """Return all public functions whose first parameters are ``(spark, data_dir)``, by name."""
    jobs = {}
    for package in (importlib.import_module(f"quaybook.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:2]
                is_local_public = (
                    function.__module__ == module_info.name and not name.startswith("_")
                )
                if is_local_public and leading_params == ["spark", "data_dir"]:
                    jobs[name] = function
    return jobs
