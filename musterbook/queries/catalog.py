"""Registry of all queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from musterbook.queries import (
    cleanup,
    files,
    integrity,
    loads,
    models,
    reporting,
    reports,
    staging,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    files,
    reports,
    staging,
    loads,
    cleanup,
    integrity,
    reporting,
    models,
    streams,
    steps,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in TOPICS
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
