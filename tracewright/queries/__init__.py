"""Predefined queries. Each takes a session and a trace folder and runs one job, forwarding any keyword arguments.

Queries that write tables use a new folder in the shared scratch area and return the data read back
from it. For persistent output, call the job in `plans`, `jobs`, `streaming` or `models` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tracewright.queries import (
    learning,
    live,
    loading,
    machines,
    quality,
    resources,
    tasks,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (machines, tasks, resources, quality, learning, loading, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
