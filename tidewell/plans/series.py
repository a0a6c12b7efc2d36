"""Queries on time series array columns: packing, exploding, filtering, aggregating, resampling and rendering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import (
    FILL_VALUE,
    GAPFILL_STEP,
    HIGH_THRESHOLD,
    LOW_THRESHOLD,
    WARMUP,
)
from tidewell.functions import series
from tidewell.functions.numbers import is_finite
from tidewell.functions.render import render_row
from tidewell.functions.times import MINUTE, SECOND
from tidewell.operators import binning, selection
from tidewell.operators.interpolate import Grid, Method, resample
from tidewell.plans.common import factory_readings
from tidewell.sources import storage
from tidewell.sources.dataset import read_table


def _read_series_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "series_blocks")


def create_time_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collect numeric readings into one series array per factory, measure and ten-minute window."""
    keys = ["factory", "measure_name"]
    return binning.pack_series(
        selection.points(factory_readings(spark, sf_dir), keys), keys, 10 * MINUTE
    )


def unnest_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each stored series into one row per point, keeping its identifying columns."""
    points = binning.unnest_series(_read_series_blocks(spark, sf_dir), "points")
    return points.select(
        "block_id", "point_no", "factory", "measure_name", "time", "value"
    )


def series_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter each stored series to the points below 75 after its first minute."""
    points = F.col("points")
    return (
        _read_series_blocks(spark, sf_dir)
        .select(
            "block_id",
            series.oldest_time(points).alias("oldest_time"),
            series.points_below(points, LOW_THRESHOLD, WARMUP).alias("kept"),
        )
        .withColumn("kept_count", F.array_size("kept"))
    )


def series_reduce(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate each stored series into counts, the fraction above 70, the mean and the final smoothed value."""
    summary = series.summarize(F.col("points"), HIGH_THRESHOLD, smoothing=0.2)
    return (
        _read_series_blocks(spark, sf_dir)
        .select("block_id", summary.alias("summary"))
        .select("block_id", "summary.*")
    )


def series_interpolate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each stored series with all four methods, on a 15-second grid padded by 30 seconds at each end."""
    keys = ["block_id"]
    # Each block is a single row, so repartitioning by block is safe. Later steps reuse this partitioning.
    points = binning.unnest_series(
        _read_series_blocks(spark, sf_dir).select(*keys, "points").repartition(*keys),
        "points",
    )
    observations = binning.mean_per_timestamp(
        points.filter(F.col("time").isNotNull() & is_finite("value")), keys
    )
    methods = {
        "linear_value": Method.LINEAR,
        "spline_value": Method.SPLINE,
        "locf_value": Method.LOCF,
        "fill_value": Method.CONSTANT,
    }
    grid = Grid(GAPFILL_STEP, margin=30 * SECOND, epoch_aligned=True)
    return resample(observations, keys, grid, methods, FILL_VALUE, slab=None)


def series_sparklines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each series' valid time range to 16 evenly spaced points, making series of any length comparable."""
    return _read_series_blocks(spark, sf_dir).select(
        "block_id", series.sparkline(F.col("points"), 16).alias("sparkline")
    )


def render_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Render each stored series row as a line of text, and write the lines as text files."""
    blocks = read_table(spark, sf_dir, "series_blocks", fan_out=True)
    rendered_df = storage.materialize(
        blocks.select("block_id", render_row(blocks.schema).alias("rendered"))
    )
    rendered_df.select("rendered").write.text(storage.work_folder(spark, "rendered"))
    return rendered_df
