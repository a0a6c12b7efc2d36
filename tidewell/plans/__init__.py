"""Predefined queries over a directory of raw telemetry tables.

Each query takes a session and the source directory ``sf_dir``, runs over full tables and returns a
DataFrame. The current time comes from the session config ``spark.tidewell.now``. Queries that write
tables or files use a new directory under ``spark.checkpoint.dir``. Each module has a companion
``*_sql`` module with equivalent DuckDB SQL, which the tests use as a reference.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    *(
        "standard",
        "loading",
        "upkeep",
        "operating",
        "exporting",
        "lookups",
        "summaries",
    ),
    *("resampling", "series", "fleet", "timelines", "estimates", "streams"),
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by function name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }
