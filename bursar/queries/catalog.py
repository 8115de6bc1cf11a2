"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bursar.books import Inputs
from bursar.queries import (
    archive,
    attribution,
    breaks,
    corrections,
    feeds,
    history,
    income,
    inventory,
    ledger,
    models,
    profiles,
    rewards,
    snapshots,
    streams,
    trading,
)

Query = Callable[[SparkSession, Inputs], DataFrame]

_QUERY_MODULES = (
    snapshots,
    corrections,
    attribution,
    breaks,
    rewards,
    income,
    history,
    inventory,
    trading,
    ledger,
    feeds,
    archive,
    streams,
    profiles,
    models,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_sql_definition(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has no SQL definition."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
