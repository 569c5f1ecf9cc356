"""Predefined queries. Each takes a SparkSession and a folder and returns a DataFrame.

The folder contains the raw inputs, as Parquet tables or landed files. If it is also the root of a
lake, tables stored there are read instead of being recomputed. Queries never write to the
folder: those that run a write job use a scratch lake and return what was written.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.queries import (
    analysis,
    cleaned,
    published,
    quality,
    raw,
    serving,
    streams,
)

type Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (raw, cleaned, published, quality, serving, analysis, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
