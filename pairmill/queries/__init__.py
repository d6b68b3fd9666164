"""Predefined queries that run operators and jobs with standard settings on a directory of tables.

Each takes `(spark, data_dir)` and returns a DataFrame. Any output is written to a new subdirectory
of the session's shared directory. Queries that can be expressed in plain SQL are accompanied by a
DuckDB equivalent, which the tests use as an independent reference implementation.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SIGNATURE = {"spark": SparkSession, "data_dir": str, "return": DataFrame}


def get_queries_by_name() -> dict[str, Query]:
    """Return this package's public functions that match the query signature, keyed by name."""
    module_names = (
        f"{__name__}.{module.name}" for module in pkgutil.iter_modules(__path__)
    )
    return {
        name: function
        for module in map(importlib.import_module, module_names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and get_type_hints(function) == _SIGNATURE
    }
