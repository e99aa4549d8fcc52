"""Look up built-in queries by name."""

import inspect
from collections.abc import Callable, Iterable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tickerloom.queries import (
    crossover,
    features,
    models,
    performance,
    prices,
    run_history,
    runs,
    strategies,
    watchlists,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    runs,
    prices,
    performance,
    crossover,
    features,
    models,
    strategies,
    run_history,
    watchlists,
)


def all_queries(modules: Iterable[ModuleType] = TOPICS) -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_of(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
