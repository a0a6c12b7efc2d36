"""Interval operations on time series: episodes, gaps, sessions, state durations and counter increases.

Window functions here run over bins, grid timestamps or sessions, whose count per series depends on
the time range rather than the source's event rate. Raw points are sorted within time buckets.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.times import (
    DAY,
    bin_time,
    micros_between,
    shift,
    step_micros,
    utc_date,
)
from tidewell.operators.interpolate import explode_ticks
from tidewell.operators.ordering import with_end_time, with_neighbours


def run_id(keys: Sequence[str], step: timedelta) -> Column:
    """Return an ID for each run of consecutive grid timestamps within a key (gaps and islands)."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy("time")).cast("long")
    )
    return F.unix_micros("time") - row_number * step_micros(step)


def find_episodes(
    grid_points: DataFrame, keys: Sequence[str], step: timedelta, condition: Column
) -> DataFrame:
    """Find the maximal runs of consecutive resampled points that satisfy ``condition``.

    The input must include each series' ``last_time``. An episode is ``ongoing`` if it includes the last point.
    """
    return (
        grid_points.filter(condition)
        .withColumn("_run", run_id(keys, step))
        .groupBy(*keys, "_run")
        .agg(
            F.min("time").alias("start_time"),
            F.max("time").alias("end_time"),
            F.count("*").alias("point_count"),
            F.max("value").alias("peak_value"),
            F.bool_or(shift("time", step) > F.col("last_time")).alias("ongoing"),
        )
        .drop("_run")
    )


def find_gaps(
    df: DataFrame,
    keys: Sequence[str],
    condition: Column,
    width: timedelta,
    min_bins: int,
) -> DataFrame:
    """Find runs of at least ``min_bins`` bins with no row matching ``condition``, between two bins with a match.

    ``other_rows`` counts the non-matching rows in the gap, which distinguishes a sensor failure from
    a connection outage.
    """
    window = Window.partitionBy(*keys).orderBy("gap_end")
    bins = df.groupBy(*keys, bin_time("time", width).alias("gap_end")).agg(
        F.count("*").alias("rows"), F.bool_or(condition).alias("occupied")
    )
    return (
        bins.withColumn("rows_so_far", F.sum("rows").over(window))
        .filter("occupied")
        .withColumns(
            {
                "gap_start": shift(F.lag("gap_end").over(window), width),
                "other_rows": F.col("rows_so_far")
                - F.col("rows")
                - F.lag("rows_so_far").over(window),
            }
        )
        .withColumn(
            "missing_bins",
            (micros_between("gap_start", "gap_end") / step_micros(width)).cast("long"),
        )
        .filter(F.col("missing_bins") >= min_bins)
        .select(*keys, "gap_start", "gap_end", "missing_bins", "other_rows")
    )


def build_partial_sessions(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Pre-aggregate rows into one partial session per bin. Rows in a bin of width ``max_gap`` share a session."""
    return (
        df.groupBy(*keys, bin_time("time", max_gap).alias("_bin"))
        .agg(
            F.min("time").alias("session_start"),
            F.max("time").alias("session_end"),
            F.count("*").alias("row_count"),
        )
        .drop("_bin")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge full or partial sessions that overlap or are at most ``max_gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "_opens", F.col("session_start") > shift(max_previous_end, max_gap)
        )
        .withColumn("_session", F.count_if("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("_session")
    )


def find_threshold_crossings(
    bins: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Find the bins where a series rises above ``threshold`` (``alert`` 'raised') or drops back ('cleared')."""
    is_above = F.col("value") > threshold
    return (
        bins.withColumn(
            "_was_high",
            F.lag(is_above, 1, False).over(Window.partitionBy(*keys).orderBy("time")),
        )
        .filter(is_above != F.col("_was_high"))
        .withColumn("alert", F.when(is_above, "raised").otherwise("cleared"))
        .drop("_was_high")
    )


def state_durations(
    reports: DataFrame, keys: Sequence[str], state_column: str, max_duration: timedelta
) -> DataFrame:
    """Compute the time spent in each state (``held_seconds``) per UTC ``date``.

    A reported state lasts until the key's next report, up to ``max_duration``. Timestamps must be unique per key.
    """
    end = F.col("end_time")
    days = explode_ticks(
        with_end_time(reports, keys, max_duration),
        bin_time("time", DAY),
        end,
        DAY,
        "day",
    )
    overlap_micros = micros_between(
        F.greatest("time", "day"), F.least(end, shift("day", DAY))
    )
    return (
        days.filter(F.col("day") < end)
        .groupBy(*keys, utc_date("day").alias("date"), state_column)
        .agg((F.sum(overlap_micros) / 1e6).alias("held_seconds"))
    )


def counter_increase(
    points: DataFrame, keys: Sequence[str], width: timedelta
) -> DataFrame:
    """Compute the ``increase`` of a cumulative counter per bin. A decrease is treated as a reset to zero.

    An increase that overflows 64 bits is null, so that one faulty counter does not fail the job.
    """
    max_per_timestamp = points.groupBy(*keys, "time").agg(F.max("value").alias("value"))
    is_reset = F.col("value") < F.col("previous_value")
    return (
        with_neighbours(max_per_timestamp, keys)
        .filter(F.col("previous_time").isNotNull())
        .groupBy(*keys, bin_time("time", width).alias("binned_timestamp"))
        .agg(
            F.count("*").alias("step_count"),
            F.count_if(is_reset).alias("reset_count"),
            F.try_sum(
                F.col("value") - F.when(is_reset, 0).otherwise(F.col("previous_value"))
            ).alias("increase"),
        )
    )
