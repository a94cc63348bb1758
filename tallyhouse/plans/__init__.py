"""Predefined queries: functions that take ``(spark, data_dir)`` and read Parquet inputs from there.

Each binds operators or jobs to the standard tables and parameters. Queries that write output use a
new namespace under the shared checkpoint directory. Each query module has a matching ``*_sql``
module with independent DuckDB SQL reference implementations, which the tests compare against.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries in this package, keyed by function name."""
    module_names = [
        module.name for module in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
