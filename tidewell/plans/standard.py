"""The twelve standard analyses of still-water readings over the last two hours, for every factory."""

from pyspark.sql import DataFrame, SparkSession

from tidewell import analyses
from tidewell.jobs.analyze import run_analyses
from tidewell.operators.interpolate import Method
from tidewell.plans.common import last_two_hours, readings
from tidewell.sources import storage


def binned_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean and approximate p90, p95 and p99 per factory in 15-second bins, oldest first."""
    return analyses.binned_percentiles(readings(spark, sf_dir), last_two_hours(spark))


def above_fleet_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return factories whose mean is more than 10% above the fleet average, highest first."""
    return analyses.above_fleet_average(readings(spark, sf_dir), last_two_hours(spark))


def binned_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean per factory in 30-second bins, oldest first."""
    return analyses.binned_average(readings(spark, sf_dir), last_two_hours(spark))


def gapfill_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample 30-second means to a 15-second grid using linear interpolation."""
    return analyses.gapfill(
        readings(spark, sf_dir), last_two_hours(spark), Method.LINEAR
    )


def gapfill_locf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample 30-second means to a 15-second grid, forward-filling gaps."""
    return analyses.gapfill(readings(spark, sf_dir), last_two_hours(spark), Method.LOCF)


def gapfill_constant(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample 30-second means to a 15-second grid, filling gaps with the constant 10."""
    return analyses.gapfill(
        readings(spark, sf_dir), last_two_hours(spark), Method.CONSTANT
    )


def gapfill_spline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample 30-second means to a 15-second grid using natural cubic spline interpolation."""
    return analyses.gapfill(
        readings(spark, sf_dir), last_two_hours(spark), Method.SPLINE
    )


def resampled_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank factories by their mean after resampling to one point per second."""
    return analyses.resampled_average(readings(spark, sf_dir), last_two_hours(spark))


def threshold_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each factory's 10-second resampled points above 70, with their count and fraction."""
    return analyses.threshold_fraction(readings(spark, sf_dir), last_two_hours(spark))


def below_threshold_after_warmup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each factory's 10-second resampled points below 75 after a one-minute warmup."""
    return analyses.below_threshold_after_warmup(
        readings(spark, sf_dir), last_two_hours(spark)
    )


def resampled_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the points per factory after resampling to a 10-second grid."""
    return analyses.resampled_count(readings(spark, sf_dir), last_two_hours(spark))


def resampled_mean(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean per factory after resampling to a 10-second grid."""
    return analyses.resampled_mean(readings(spark, sf_dir), last_two_hours(spark))


def run_all_analyses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all twelve analyses on one table snapshot, save the results and return their row counts."""
    output_dir = storage.work_folder(spark, "analyses")
    return run_analyses(
        readings(spark, sf_dir), last_two_hours(spark), output_dir
    ).drop("error")
