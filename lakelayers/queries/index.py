"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lakelayers.queries import (
    bronze,
    gold,
    history,
    ingestion,
    layout,
    learning,
    quality,
    refresh,
    reports,
    silver,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        refresh,
        layout,
        streams,
        ingestion,
        bronze,
        history,
        silver,
        gold,
        reports,
        quality,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
