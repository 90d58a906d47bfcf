"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cardsieve.queries import (
    cleaning,
    evaluation,
    features,
    loading,
    modelling,
    profiling,
    repeats,
    streams,
)

Query = Callable[..., DataFrame]

_MODULES = (
    loading,
    cleaning,
    repeats,
    profiling,
    features,
    evaluation,
    modelling,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL defined as `<NAME>_SQL` in the query's module, if any."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
