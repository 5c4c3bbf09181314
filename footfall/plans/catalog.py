"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    live,
    loading,
    mobility,
    places,
    reports,
    text,
    traffic,
    visitors,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (reports, loading, traffic, visitors, places, mobility, text, live)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
