"""Discovery of runnable jobs, and of equivalent SQL queries for jobs with exact results."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame

_JOB_PACKAGES = ("aislecast.plans", "aislecast.streaming")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find public functions in the job packages that take ``spark`` followed by ``data_dir`` or ``output_dir``."""
    modules = [
        import_module(f"{package}.{module.name}")
        for package in _JOB_PACKAGES
        for module in pkgutil.iter_modules(import_module(package).__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def sql_statements() -> dict[str, str]:
    """Load the DuckDB queries over the input tables, keyed by result name."""
    sql_dirs = [resources.files(package) / "sql" for package in _JOB_PACKAGES]
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for sql_dir in sql_dirs
        for file in sql_dir.iterdir()
    }


def _is_job(function: Callable) -> bool:
    return list(inspect.signature(function).parameters)[:2] in (
        ["spark", "data_dir"],
        ["spark", "output_dir"],
    )
