"""Named queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that run a job write its output to a scratch directory and read the result back. To persist
a job's output, call it from `matchflow.jobs` or `matchflow.streaming` with your own output directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchflow.queries import ingest, insights, mailings, matches, predictions, streams


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, matches, mailings, insights, streams, predictions)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
