"""Aggregate points by timestamp and time bin. All aggregations use a map-side combine before the shuffle."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.series import create_time_series
from tidewell.functions.times import bin_time

PERCENTILES = (90, 95, 99)


def with_bin(
    df: DataFrame, bin_width: timedelta, output_col: str = "binned_timestamp"
) -> DataFrame:
    """Add a column with the start time of each row's bin."""
    return df.withColumn(output_col, bin_time("time", bin_width))


def mean_per_timestamp(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Average values with the same timestamp, returning one point per series and time."""
    return points.groupBy(*keys, "time").agg(F.avg("value").alias("value"))


def binned_means(
    points: DataFrame, keys: Sequence[str], bin_width: timedelta
) -> DataFrame:
    """Return the mean per series and non-empty bin, timestamped at the start of the bin."""
    return mean_per_timestamp(with_bin(points, bin_width, "time"), keys)


def percentile_columns(
    percentiles: Sequence[int] = PERCENTILES, accuracy: int = 10_000
) -> list[Column]:
    """Return aggregates ``p90``, ``p95``, ... of ``value``, from one sketch with rank error ``1 / accuracy``."""
    estimates = F.percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], accuracy
    )
    return [
        estimates[index].alias(f"p{percentile}")
        for index, percentile in enumerate(percentiles)
    ]


def value_stats(
    points: DataFrame,
    keys: Sequence[Column | str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute ``value_count``, ``avg`` and approximate percentiles for each group."""
    return points.groupBy(*keys).agg(
        F.count("*").alias("value_count"),
        F.avg("value").alias("avg"),
        *percentile_columns(percentiles),
    )


def pack_series(
    points: DataFrame, keys: Sequence[str], block_width: timedelta
) -> DataFrame:
    """Collect points into one ``series`` per key and time block. Blocks keep arrays small for high-volume sources."""
    return (
        mean_per_timestamp(points, keys)
        .groupBy(bin_time("time", block_width).alias("block_start"), *keys)
        .agg(
            create_time_series(F.col("time"), F.col("value")).alias("series"),
            F.count("*").alias("point_count"),
        )
        .select(*keys, "block_start", "series", "point_count")
    )


def unnest_series(
    df: DataFrame, series_col: str, output_cols: tuple[str, str] = ("time", "value")
) -> DataFrame:
    """Explode a series column into one row per element, with its array index as ``point_no``."""
    time_col, value_col = output_cols
    return (
        df.select("*", F.posexplode(series_col).alias("point_no", "_point"))
        .withColumns({time_col: F.col("_point.time"), value_col: F.col("_point.value")})
        .drop(series_col, "_point")
    )
