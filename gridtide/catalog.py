"""Discover the built-in queries, jobs and streams by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from gridtide import jobs, plans, streaming


def discover_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, tables_dir, ...)`` job, stream and plan functions by name."""
    entry_points = {}
    for package in (jobs, streaming, plans):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and _is_entry_point(member)
                ):
                    entry_points[name] = member
    return entry_points


def _is_entry_point(function: Callable) -> bool:
    signature_matches = list(inspect.signature(function).parameters)[:2] == [
        "spark",
        "tables_dir",
    ]
    return signature_matches and not function.__name__.startswith(("_", "read_"))
