"""Read text files as numbered lines: ``file_id``, ``line_no``, ``loaded_at`` and ``line``.

Lines have no event time, so their timestamps are derived by counting backwards from the load time.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.times import timestamp_lit, to_micros
from tidewell.operators.numbering import with_row_number_across_splits

LINE_SPACING = timedelta(milliseconds=50)

_LINES_PER_SHARD = 50_000
_MAX_SHARDS = 65_536


def line_shard() -> Column:
    """Return a line's shard within its file. Joining on file and shard spreads a large file across tasks."""
    return F.pmod(
        F.floor(F.col("line_no") / _LINES_PER_SHARD), F.lit(_MAX_SHARDS)
    ).alias("shard")


def line_time(spacing: timedelta = LINE_SPACING) -> Column:
    """Return a timestamp ``spacing`` earlier than the previous line's, which keeps record keys distinct."""
    return F.timestamp_micros(
        F.unix_micros("loaded_at") - F.col("line_no") * to_micros(spacing)
    )


def split_fields(line: Column | str, field_count: int) -> Column:
    """Split on commas without quote handling. Anything after ``field_count`` fields stays in one final element."""
    return F.split(line, ",", field_count + 1)


def add_file_metadata(
    text_df: DataFrame, loaded_at: datetime | None = None
) -> DataFrame:
    """Add file and input split metadata to each line of a batch or streaming text source.

    ``file_id`` is the file's URL. ``loaded_at`` defaults to the file's modification time.
    """
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        (
            timestamp_lit(loaded_at)
            if loaded_at
            else F.col("_metadata.file_modification_time")
        ).alias("loaded_at"),
        F.col("value").alias("line"),
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number the lines from ``add_file_metadata``, starting at 0 in each file, even if multiple tasks read it."""
    numbered_df = with_row_number_across_splits(
        lines_df, ["file_id"], "split_start", "line_no"
    )
    return numbered_df.select("file_id", "line_no", "loaded_at", "line")


def read_lines(
    spark: SparkSession, paths: str | Sequence[str], loaded_at: datetime | None = None
) -> DataFrame:
    """Read plain or compressed text files as numbered lines. Paths may be directories or glob patterns."""
    return number_lines(add_file_metadata(spark.read.text(paths), loaded_at))
