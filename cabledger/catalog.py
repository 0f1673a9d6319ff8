"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "plans",
    "sources",
    "operators",
    "quality",
    "analytics",
    "streaming",
    "network",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"cabledger.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
