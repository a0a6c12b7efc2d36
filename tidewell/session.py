"""Spark session creation and configuration helpers."""

import sys
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

_settings_lock = threading.Lock()
_settings_ref_counts: Counter[tuple[int, str]] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI and tests. The library itself works with any session."""
    builder = SparkSession.builder.appName("tidewell")
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording a Python call site for every column expression makes building plans several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # A single job exceeds the default of 100 cache entries, which would force recompilation on every batch.
        "spark.sql.codegen.cache.maxEntries": "4000",
    }
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, without separate executors."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` the user has not configured, and unset them when the last thread using them exits."""
    session_id = id(spark)
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _settings_ref_counts[session_id, key]
            or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _settings_ref_counts[session_id, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _settings_ref_counts[session_id, key] -= 1
                if not _settings_ref_counts[session_id, key]:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], object], at_once: int = 6
) -> list:
    """Run independent Spark actions concurrently and return their results. Errors are raised only after all finish."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value so that executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
