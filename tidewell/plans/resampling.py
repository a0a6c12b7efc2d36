"""Resample the last two hours of raw power readings to a 10-second grid with each gap-filling method.

Unlike the standard gap-filling analyses, these queries do not bin first, so a high-volume factory's
series grows with its reading count and is processed in chunks.
"""

from pyspark.sql import DataFrame, SparkSession

from tidewell.analyses import FACTORY, RESAMPLE_STEP, Scope
from tidewell.operators import binning
from tidewell.operators.interpolate import Grid, Method, resample
from tidewell.plans.common import now, readings


def _resample_power(spark: SparkSession, sf_dir: str, method: Method) -> DataFrame:
    observations = binning.mean_per_timestamp(
        Scope("power_kw", now(spark)).points(readings(spark, sf_dir)), FACTORY
    )
    resampled_df = resample(
        observations, FACTORY, Grid(RESAMPLE_STEP), method, fill_value=0.0
    )
    return resampled_df.withColumnRenamed("value", "power_kw")


def power_by_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample power usage by linear interpolation between adjacent readings."""
    return _resample_power(spark, sf_dir, Method.LINEAR)


def power_carried_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forward-fill power usage from the last reading at or before each grid timestamp."""
    return _resample_power(spark, sf_dir, Method.LOCF)


def power_or_zero(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample power usage, zero-filling grid timestamps that have no exactly matching reading."""
    return _resample_power(spark, sf_dir, Method.CONSTANT)


def power_by_spline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample power usage with a natural cubic spline through all of a factory's readings."""
    return _resample_power(spark, sf_dir, Method.SPLINE)
