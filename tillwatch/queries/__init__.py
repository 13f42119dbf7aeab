"""Predefined queries over an archive directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write tables use a temporary lake; use `tillwatch.plans` and `tillwatch.streaming`
to persist them in your own lake. Where a query can be expressed in plain SQL, a constant in the
same module holds the reference SQL in DuckDB's dialect, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(__path__, f"{__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_reference_sql(query: Query) -> str | None:
    """Return the reference SQL for `query`, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
