"""Utilities for small files and working directories on any Hadoop-compatible file system."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidewell.session import default_settings, is_local

# Spark's default timestamp encoding has no statistics, which prevents data skipping on time filters.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Shuffle files are not reused after a staging write, so delete them immediately instead of on garbage collection.
STAGE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_made_in_this_run: set[str] = set()
_staging_dirs: ContextVar[list[str]] = ContextVar("stages")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literal_path(url: str) -> str:
    """Decode a URL and escape glob characters so Spark's readers match only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(url))


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. An existing file is never overwritten."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has published {path}")


def new_run_folder(parent: str, label: str) -> str:
    """Return a unique directory path under ``parent`` and register it as owned by this run."""
    folder = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex[:16]}"
    _made_in_this_run.add(folder)
    return folder


def is_owned_by_run(folder: str) -> bool:
    """Check whether ``folder`` or its immediate parent came from ``new_run_folder`` in this run."""
    parent, _, name = folder.rpartition("/")
    return folder in _made_in_this_run or (
        parent in _made_in_this_run and not name.startswith(".")
    )


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a directory owned by this run. Raise ``PermissionError`` for any other path."""
    if not is_owned_by_run(folder):
        raise PermissionError(f"{folder} was not made by this run")
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
    _made_in_this_run.discard(folder)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: the session's ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tidewell-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a new working directory path in shared storage for this run's tables and files."""
    return new_run_folder(get_checkpoint_root(spark), label)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``rows`` once and write the result to shared storage, where it survives executor loss.

    Spark then knows the actual size and broadcasts the result in joins only if it is small. The files
    are retained until the enclosing ``temporary_stages`` block, if any, exits.
    """
    return _write_to_staging(rows, _staging_dirs.get([]), partition_by)


def _write_to_staging(
    rows: DataFrame, cleanup_dirs: list[str], partition_by: str | None = None
) -> DataFrame:
    spark = rows.sparkSession
    folder = work_folder(spark, "stage")
    cleanup_dirs.append(folder)
    with default_settings(spark, STAGE_SETTINGS):
        rows.write.parquet(folder, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """On exit, delete the staging data that this thread materialized inside the block.

    Yields a function for materializing results that must outlive the block.
    """
    outer_dirs = _staging_dirs.get([])
    cleanup_dirs = []
    token = _staging_dirs.set(cleanup_dirs)
    try:
        yield lambda rows: _write_to_staging(rows, outer_dirs)
    finally:
        _staging_dirs.reset(token)
        for folder in cleanup_dirs:
            discard(spark, folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors for reuse within the context. Lost blocks are recomputed from lineage."""
    # Without this setting, a small cached result keeps every shuffle partition and later writes one file for each.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.read.schema(schema).parquet().limit(0)
