"""Registry of built-in queries, keyed by function name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from martwright.queries import (
    changes,
    cleaning_steps,
    drilldowns,
    estimates,
    inbox,
    predictions,
    quality,
    refresh,
    reports,
    staging,
    streams,
    warehouse,
)

_QUERY_MODULES = (
    inbox,
    quality,
    cleaning_steps,
    staging,
    refresh,
    changes,
    warehouse,
    drilldowns,
    reports,
    estimates,
    predictions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and not name.startswith("_")
    and function.__annotations__["return"] is DataFrame
}
