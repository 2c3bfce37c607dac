"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hailyard.queries import (
    changes,
    demand,
    intake,
    people,
    predictions,
    reports,
    speeds,
    storage,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        reports,
        people,
        speeds,
        demand,
        predictions,
        intake,
        changes,
        storage,
        streams,
        upkeep,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    if function.__annotations__["return"] is DataFrame
}


def statement(name: str) -> str | None:
    """Return the query's reference DuckDB SQL, or None if its result is approximate or requires iteration."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
