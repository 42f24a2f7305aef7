"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from courtcast.queries import (
    deliveries,
    features,
    forecasts,
    models,
    predictions,
    profiles,
    rankings,
    streams,
    teams,
    upkeep,
)

_MODULES = (
    deliveries,
    features,
    forecasts,
    models,
    predictions,
    profiles,
    rankings,
    streams,
    teams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

EQUIVALENT_SQL: dict[str, str] = {
    name: statement
    for name, function in QUERIES.items()
    if (statement := getattr(inspect.getmodule(function), f"{name.upper()}_SQL", None))
}
