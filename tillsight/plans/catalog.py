"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillsight.plans import (
    churn,
    cohorts,
    customers,
    loading,
    models,
    quality,
    reports,
    sales,
    scorers,
    streams,
    wholesale,
)

_QUERY_MODULES = (
    sales,
    customers,
    cohorts,
    churn,
    models,
    scorers,
    quality,
    loading,
    streams,
    wholesale,
    reports,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
