"""Discover the predefined queries and run them by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.plans import changes, demand, drift, features, loading, models, pricing


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loading, changes, demand, features, models, pricing, drift)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run the named query against the shop's tables in ``data_dir``."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(
            f"There is no query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    return queries[name](spark, data_dir)
