"""Catalog of predefined queries for the command line."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flowguard.queries import (
    detections,
    features,
    hit_files,
    imports,
    learning,
    profiles,
    results,
    review,
    streams,
)

QUERY_MODULES = (
    imports,
    hit_files,
    features,
    detections,
    profiles,
    results,
    review,
    learning,
    streams,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
