"""Per-factory time series queries: measure alignment, gaps, episodes, outliers, statuses and counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell import analyses
from tidewell.analyses import (
    FACTORY,
    FILL_VALUE,
    HIGH_THRESHOLD,
    LOOKBACK,
    MEAN_BIN,
    MEASURE,
    RESAMPLE_STEP,
)
from tidewell.functions.numbers import is_finite
from tidewell.functions.times import HOUR, MINUTE
from tidewell.operators import binning, interpolate, outliers, selection, timelines
from tidewell.operators.ordering import as_of_join
from tidewell.plans.common import (
    factory_readings,
    last_two_hours,
    now,
    readings,
    recent_still_water,
    still_water,
)

STATUS_TTL = 10 * MINUTE


def _get_deduplicated_status_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one line status per factory and timestamp, keeping the report with the highest reading ID."""
    return (
        factory_readings(spark, sf_dir)
        .filter(
            (F.col("measure_name") == "line_status")
            & F.col("measure_varchar").isNotNull()
        )
        .groupBy("time", "factory")
        .agg(F.max_by("measure_varchar", "reading_id").alias("status"))
    )


def align_measures_on_grid(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align each factory's three numeric measures from the last two hours on a shared 30-second grid."""
    measures = ["still_water", "sparkling_water", "power_kw"]
    series_keys = ["factory", "measure_name"]
    recent_readings = selection.recent(
        factory_readings(spark, sf_dir), LOOKBACK, now(spark)
    )
    points = selection.points(recent_readings, series_keys, *measures)
    return interpolate.align_measures(
        binning.mean_per_timestamp(points, series_keys), FACTORY, measures, MEAN_BIN
    )


def reporting_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of at least two minutes in still-water readings, where gap filling would have to impute values."""
    is_valid_reading = (F.col("measure_name") == MEASURE) & is_finite("measure_double")
    return timelines.find_gaps(
        factory_readings(spark, sf_dir), FACTORY, is_valid_reading, MEAN_BIN, min_bins=4
    )


def threshold_episodes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each factory's runs of 10-second points above 70 in the last two hours, with start, end and peak."""
    points = analyses.resampled_points(readings(spark, sf_dir), last_two_hours(spark))
    return timelines.find_episodes(
        points, FACTORY, RESAMPLE_STEP, analyses.is_above(HIGH_THRESHOLD)
    )


def time_weighted_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 15-minute still-water means, weighted by time so that bursts of readings do not dominate."""
    timestamp_means = binning.mean_per_timestamp(
        recent_still_water(spark, sf_dir), FACTORY
    )
    return interpolate.time_weighted_means(timestamp_means, FACTORY, 15 * MINUTE)


def gapfill_method_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the leave-one-out error of each gap-filling method on each factory's observed bins."""
    bins = binning.binned_means(recent_still_water(spark, sf_dir), FACTORY, MEAN_BIN)
    return interpolate.leave_one_out_errors(bins, FACTORY, FILL_VALUE)


def moving_window_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find readings more than four standard deviations from the trailing ten-minute mean of their series."""
    series_keys = ["factory", "measure_name"]
    points = selection.points(
        factory_readings(spark, sf_dir), ["reading_id", *series_keys]
    )
    flagged = outliers.moving_window_outliers(
        points, series_keys, 10 * MINUTE, min_count=10, min_distance=1, deviations=4
    )
    return flagged.withColumnRenamed("value", "measure_double")


def output_by_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate still-water output by factory and latest line status, using an as-of join with a ten-minute lookback."""
    timestamp_totals = (
        still_water(spark, sf_dir)
        .groupBy("factory", "time")
        .agg(
            F.count("*").alias("size"),
            F.sum("value").alias("total"),
            F.count_if(F.col("value") == 0).alias("zeros"),
        )
    )
    return (
        as_of_join(
            timestamp_totals,
            _get_deduplicated_status_reports(spark, sf_dir),
            FACTORY,
            STATUS_TTL,
        )
        .groupBy("factory", "status")
        .agg(
            F.sum("size").alias("value_count"),
            (F.sum("total") / F.sum("size")).alias("avg_still_water"),
            F.sum("zeros").alias("zero_count"),
        )
    )


def status_durations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the time spent in each line status per factory and day. A status report expires after ten minutes."""
    durations = timelines.state_durations(
        _get_deduplicated_status_reports(spark, sf_dir), FACTORY, "status", STATUS_TTL
    )
    return durations.withColumnRenamed("date", "status_date")


def counter_increase(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute bottles produced per factory and hour from a cumulative counter, accounting for resets."""
    counters = (
        factory_readings(spark, sf_dir)
        .filter(
            (F.col("measure_name") == "bottles_total") & (F.col("measure_bigint") >= 0)
        )
        .withColumnRenamed("measure_bigint", "value")
    )
    hourly_increases = timelines.counter_increase(counters, FACTORY, HOUR)
    return hourly_increases.withColumnsRenamed(
        {"binned_timestamp": "hour_start", "increase": "bottles"}
    )
