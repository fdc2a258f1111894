"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dueboard.plans import (
    batch_jobs,
    drilldowns,
    histories,
    mail,
    predictions,
    quality,
    reports,
    streams,
    trends,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    reports,
    drilldowns,
    mail,
    workbooks,
    quality,
    trends,
    histories,
    predictions,
    batch_jobs,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name in module order."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
