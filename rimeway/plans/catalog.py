"""Discovery of the predefined queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rimeway import plans

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions in `rimeway.plans` whose first parameters are (spark, data_dir)."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = list(inspect.signature(function).parameters)
            is_local_public = (
                function.__module__ == module.__name__ and not name.startswith("_")
            )
            if is_local_public and parameters[:2] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
