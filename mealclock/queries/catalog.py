"""Registry of queries by name, used by the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mealclock.queries import (
    clustering,
    evaluation,
    features,
    ingest,
    load,
    models,
    orders,
    profiles,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    ingest,
    orders,
    load,
    profiles,
    features,
    evaluation,
    models,
    clustering,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in TOPICS
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
