"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# The packages that have a ``queries`` module.
AREAS = (
    "plans",
    "sources",
    "operators",
    "functions",
    "quality",
    "maintenance",
    "analytics",
    "streaming",
    "graph",
    "learning",
)


def area_queries(area: str) -> dict[str, Query]:
    """Return the public functions defined in a package's ``queries`` module, keyed by name."""
    module = importlib.import_module(f"answerpace.{area}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return the queries from all packages in ``AREAS``, keyed by name."""
    return {name: query for area in AREAS for name, query in area_queries(area).items()}
