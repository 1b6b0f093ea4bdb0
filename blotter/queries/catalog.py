"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from blotter.queries import (
    analysis,
    comparisons,
    lake,
    predictions,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in (
            lake,
            quality,
            analysis,
            comparisons,
            predictions,
            streams,
            steps,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
