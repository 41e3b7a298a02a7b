"""Registry for looking up built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake.queries import (
    analytics,
    checks,
    corrections,
    downloads,
    refining,
    rows,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        downloads,
        rows,
        tables,
        refining,
        corrections,
        checks,
        analytics,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_equivalent_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None for estimates and models, which have no exact result."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )
