"""Predefined queries over a dataset, each a function of `(spark, data_dir)`.

A query runs operators, jobs or streams against the standard tables. All writes go to a new
scratch directory, so the dataset is never modified. Where the result can be expressed in SQL, a
`*_SQL` constant in DuckDB's dialect follows the function, and the tests compare the two.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.dataset import Dataset

Query = Callable[[SparkSession, Dataset], DataFrame]


def get_query_catalog() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and "data_dir" in inspect.signature(function).parameters:
                queries[name] = function
    return queries
