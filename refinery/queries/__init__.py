"""Entry points for the library's jobs, each taking a SparkSession and an input data directory.

Each query runs a job end to end with fixed parameters and returns its result. Jobs that write use
new layers in scratch storage and return the data read back from them. To maintain persistent
tables, call the underlying functions directly.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_TOPICS = (
    "ingestion",
    "refinement",
    "publication",
    "history",
    "monitoring",
    "curation",
    "streams",
    "models",
)


def get_registered_queries() -> dict[str, Query]:
    """Return all queries keyed by function name, in topic order."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in _TOPICS)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
