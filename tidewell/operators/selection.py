"""Filters on readings by measure, source and time. All predicates are pushed down to the Parquet scan."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_finite
from tidewell.functions.times import ago, timestamp_lit


def recent(
    df: DataFrame, lookback: timedelta, now: datetime | None = None
) -> DataFrame:
    """Return rows strictly after ``now - lookback``. There is no upper bound, to allow for clock skew."""
    return df.filter(F.col("time") > ago(lookback, now))


def between(df: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return rows with ``time`` between ``start`` and ``end``, inclusive."""
    return df.filter(F.col("time").between(timestamp_lit(start), timestamp_lit(end)))


def points(readings: DataFrame, columns: Sequence[str], *measures: str) -> DataFrame:
    """Select ``columns``, ``time`` and ``value`` for finite double readings of ``measures`` (all by default)."""
    if measures:
        readings = readings.filter(F.col("measure_name").isin(*measures))
    return readings.filter(is_finite("measure_double")).select(
        *columns, "time", F.col("measure_double").alias("value")
    )
