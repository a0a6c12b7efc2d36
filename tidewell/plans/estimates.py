"""Queries using sketches, robust statistics and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from tidewell.analyses import FACTORY, LOOKBACK, MEAN_BIN, MEASURE
from tidewell.functions.times import DAY, HOUR, MINUTE, bin_time, utc_date
from tidewell.operators import binning, clustering, forecast, selection, sketches
from tidewell.operators.clipping import clipped_means
from tidewell.operators.simplify import simplify
from tidewell.plans.common import (
    factory_readings,
    now,
    readings,
    recent_still_water,
    write_and_read_back,
    still_water,
)


def approx_fleet_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate p90, p95 and p99 of every numeric measure over all history, per region and for the fleet."""
    points = selection.points(readings(spark, sf_dir), ["measure_name", "region"])
    percentiles = sketches.percentiles_by_level(
        points, ["measure_name"], {"fleet": [], "region": ["region"]}
    )
    return percentiles.select(
        "measure_name", "level", "region", "value_count", "p90", "p95", "p99"
    )


def approx_percentile_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store a quantile summary per measure, region and hour, and roll the summaries up into daily percentiles."""
    keys = ["measure_name", "region"]
    points = selection.points(readings(spark, sf_dir), keys)
    hourly = sketches.build_quantile_summaries(
        points, [bin_time("time", HOUR).alias("hour_start"), *keys]
    )
    stored = write_and_read_back(hourly, "hourly_summaries", "hour_start")
    return sketches.percentiles_from_summaries(
        stored, ["measure_name", utc_date("hour_start").alias("event_date")]
    )


def approx_active_factories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct factories reporting each measure, per hour and per day."""
    counts = sketches.estimate_active_sources(
        readings(spark, sf_dir), ["measure_name"], "factory", {"hour": HOUR, "day": DAY}
    )
    return counts.withColumnRenamed("active", "active_factories")


def clipped_fleet_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fleet mean per measure, using iterative three-sigma clipping to exclude spikes and stoppages."""
    points = selection.points(readings(spark, sf_dir), ["measure_name"])
    return clipped_means(points, ["measure_name"]).withColumnRenamed("passes", "rounds")


def simplify_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample each factory's last two hours of points, with a maximum linear interpolation error of 10."""
    points = binning.mean_per_timestamp(recent_still_water(spark, sf_dir), FACTORY)
    return simplify(points, FACTORY, max_error=10).withColumnRenamed("value", MEASURE)


def factory_trend_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a linear trend to each factory's last two hours of still water, and forecast 15 minutes ahead."""
    points = recent_still_water(spark, sf_dir)
    return forecast.fit_linear_trends(
        points, FACTORY, now(spark), horizon=15 * MINUTE, min_span=MINUTE
    )


def next_bin_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each 30-second mean in the last hour from the previous three, using a model trained on older bins."""
    bins = binning.binned_means(still_water(spark, sf_dir), FACTORY, MEAN_BIN)
    predictions = forecast.next_bin_forecasts(
        bins, FACTORY, now(spark) - HOUR, lags=3, max_age=10 * MINUTE
    )
    return predictions.withColumnsRenamed(
        {"time": "binned_timestamp", "value": "actual"}
    )


def learned_gapfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate still water from power use with robust linear regression per factory, holding out every fifth bin."""
    points = selection.points(
        factory_readings(spark, sf_dir),
        ["factory", "measure_name"],
        MEASURE,
        "power_kw",
    )
    bins = forecast.estimate_from_measure(
        points, FACTORY, MEASURE, "power_kw", MEAN_BIN, 5 * MEAN_BIN, min_train=10
    )
    renamed = bins.withColumnsRenamed(
        {"time": "binned_timestamp", "predictor": "power_kw"}
    )
    return renamed.select(
        "factory", "binned_timestamp", "bin_role", "power_kw", "observed", "estimate"
    )


def factory_profile_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group factories into four clusters by the shape of their last two hours of data, ignoring absolute level."""
    width = 15 * MINUTE
    num_bins = LOOKBACK // width
    profiles = clustering.build_profiles(
        still_water(spark, sf_dir), FACTORY, now(spark) - LOOKBACK, width, num_bins
    )
    return clustering.cluster_profiles(profiles, FACTORY, num_bins, clusters=4).drop(
        "profile"
    )
