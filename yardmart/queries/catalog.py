"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from yardmart.queries import (
    analysis,
    audits,
    core,
    domains,
    estimates,
    ingestion,
    loads,
    marts,
    rankings,
    reloads,
    reports,
    streams,
    views,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    core,
    marts,
    rankings,
    reports,
    loads,
    reloads,
    views,
    ingestion,
    streams,
    audits,
    analysis,
    estimates,
    domains,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
