"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.queries import (
    features,
    forecasts,
    ingestion,
    models,
    profiling,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            profiling,
            reports,
            features,
            models,
            forecasts,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
    }
