"""The twelve standard analyses of a single measure over a lookback window.

Each takes readings and a ``Scope`` and covers all factories, unless the scope specifies one.
Result columns are named after the measure, as in ``avg_still_water``.
"""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.functions.numbers import TOLERANCE, round_half_away
from tidewell.functions.series import create_time_series
from tidewell.functions.times import HOUR, MINUTE, SECOND, shift
from tidewell.operators import binning, fleet, interpolate, selection
from tidewell.operators.interpolate import Grid, Method

FACTORY = ("factory",)
LOCATION = ("province", "region", "factory")

# Default analysis parameters.
MEASURE = "still_water"
LOOKBACK = 2 * HOUR
PERCENTILE_BIN = 15 * SECOND
MEAN_BIN = 30 * SECOND
GAPFILL_STEP = 15 * SECOND
RESAMPLE_STEP = 10 * SECOND
FLEET_RATIO = 1.1
FILL_VALUE = 10.0
HIGH_THRESHOLD = 70.0
LOW_THRESHOLD = 75.0
WARMUP = MINUTE


@dataclass(frozen=True)
class Scope:
    """Input filters. ``now`` is fixed at construction, so analyses that share a scope see the same rows."""

    measure: str = MEASURE
    now: datetime = field(default_factory=lambda: datetime.now(UTC))
    lookback: timedelta = LOOKBACK
    factory: str | None = None

    def fleet_points(self, readings: DataFrame) -> DataFrame:
        """Return the measure's finite values in the lookback window for all factories, including null ones."""
        return selection.points(
            selection.recent(readings, self.lookback, self.now), LOCATION, self.measure
        )

    def points(self, readings: DataFrame) -> DataFrame:
        """Filter ``fleet_points`` to the selected factory, or to all non-null factories if none is set."""
        predicate = (
            F.col("factory").isNotNull()
            if self.factory is None
            else F.col("factory") == self.factory
        )
        return self.fleet_points(readings).filter(predicate)


def rounded_stats(measure: str) -> list[Column]:
    """Return the mean and percentile columns of ``value_stats``, rounded and suffixed with the measure name."""
    names = ["avg", *[f"p{percentile}" for percentile in binning.PERCENTILES]]
    return [round_half_away(name).alias(f"{name}_{measure}") for name in names]


def binned_percentiles(
    readings: DataFrame, scope: Scope, width: timedelta = PERCENTILE_BIN
) -> DataFrame:
    """Compute the mean and approximate p90, p95 and p99 per factory and bin, oldest bin first."""
    return (
        binning.value_stats(
            binning.with_bin(scope.points(readings), width),
            ["binned_timestamp", *LOCATION],
        )
        .select(*LOCATION, "binned_timestamp", *rounded_stats(scope.measure))
        .orderBy("binned_timestamp")
    )


def above_fleet_average(
    readings: DataFrame, scope: Scope, ratio: float = FLEET_RATIO
) -> DataFrame:
    """Return factories whose mean exceeds ``ratio`` times the mean of all fleet readings, highest first."""
    above_df = fleet.compare_with_fleet(
        fleet.totals(scope.fleet_points(readings), LOCATION), ratio
    ).filter("above")
    if scope.factory is not None:
        above_df = above_df.filter(F.col("factory") == scope.factory)
    return above_df.orderBy(F.desc("avg")).select(
        *LOCATION,
        F.col("avg").alias(f"avg_{scope.measure}"),
        F.col("fleet_avg").alias(f"fleet_avg_{scope.measure}"),
    )


def _rounded_bin_means(
    readings: DataFrame, scope: Scope, width: timedelta
) -> DataFrame:
    return binning.binned_means(scope.points(readings), FACTORY, width).withColumn(
        "value", round_half_away("value")
    )


def binned_average(
    readings: DataFrame, scope: Scope, width: timedelta = MEAN_BIN
) -> DataFrame:
    """Compute the rounded mean per factory and non-empty bin, oldest bin first."""
    return (
        _rounded_bin_means(readings, scope, width)
        .select(
            F.col("time").alias("binned_timestamp"),
            F.col("value").alias(f"avg_{scope.measure}"),
            "factory",
        )
        .orderBy("binned_timestamp")
    )


def gapfill(
    readings: DataFrame,
    scope: Scope,
    method: Method,
    width: timedelta = MEAN_BIN,
    step: timedelta = GAPFILL_STEP,
    fill_value: float = FILL_VALUE,
) -> DataFrame:
    """Resample each factory's rounded bin means onto a regular grid from its first bin to its last."""
    bins_df = _rounded_bin_means(readings, scope, width)
    filled_df = interpolate.resample(
        bins_df, FACTORY, Grid(step), method, fill_value, slab=None
    )
    return filled_df.select(
        "factory",
        "time",
        round_half_away("value").alias(f"interpolated_{scope.measure}"),
    )


def resampled_average(
    readings: DataFrame, scope: Scope, step: timedelta = SECOND
) -> DataFrame:
    """Rank factories by their mean after linear resampling, so bursts of readings do not bias the result."""
    means_df = interpolate.resampled_means(
        binning.mean_per_timestamp(scope.points(readings), FACTORY), FACTORY, step
    )
    return means_df.orderBy(F.desc("value")).withColumnRenamed(
        "value", f"avg_{scope.measure}"
    )


def _rounded_timestamp_means(readings: DataFrame, scope: Scope) -> DataFrame:
    return binning.mean_per_timestamp(
        scope.points(readings).withColumn("value", round_half_away("value")), FACTORY
    )


def resampled_points(
    readings: DataFrame, scope: Scope, step: timedelta = RESAMPLE_STEP
) -> DataFrame:
    """Linearly resample each factory's rounded values, keeping its ``first_time`` and ``last_time``."""
    means_df = _rounded_timestamp_means(readings, scope)
    return interpolate.resample(
        means_df, FACTORY, Grid(step), keep=["first_time", "last_time"]
    )


def is_above(threshold: float) -> Column:
    """Check whether ``value`` exceeds the threshold by more than the floating-point tolerance."""
    return F.col("value") - threshold > TOLERANCE


def threshold_fraction(
    readings: DataFrame,
    scope: Scope,
    threshold: float = HIGH_THRESHOLD,
    step: timedelta = RESAMPLE_STEP,
) -> DataFrame:
    """Return each factory's resampled points above ``threshold``, with their count and fraction of the total."""
    exceeds_threshold = is_above(threshold)
    name = f"{scope.measure}_above_threshold"
    return (
        resampled_points(readings, scope, step)
        .groupBy("factory")
        .agg(
            create_time_series(F.col("time"), F.col("value"), exceeds_threshold).alias(
                name
            ),
            F.count_if(exceeds_threshold).alias(f"count_{name}"),
            round_half_away(F.count_if(exceeds_threshold) / F.count("*"), 4).alias(
                f"fraction_{name}"
            ),
        )
    )


def below_threshold_after_warmup(
    readings: DataFrame,
    scope: Scope,
    threshold: float = LOW_THRESHOLD,
    warmup: timedelta = WARMUP,
    step: timedelta = RESAMPLE_STEP,
) -> DataFrame:
    """Return each factory's resampled points below ``threshold`` more than ``warmup`` after its first reading."""
    predicate = (threshold - F.col("value") > TOLERANCE) & (
        F.col("time") > shift("first_time", warmup)
    )
    series = create_time_series(F.col("time"), F.col("value"), predicate).alias(
        f"{scope.measure}_below_threshold"
    )
    return resampled_points(readings, scope, step).groupBy("factory").agg(series)


def resampled_count(
    readings: DataFrame,
    scope: Scope,
    step: timedelta = RESAMPLE_STEP,
    where: Column | None = None,
) -> DataFrame:
    """Count resampled points per factory as a double, optionally only those whose ``value`` satisfies ``where``."""
    if where is None:
        counts_df = interpolate.resampled_counts(scope.points(readings), FACTORY, step)
    else:
        counts_df = (
            resampled_points(readings, scope, step)
            .groupBy("factory")
            .agg(F.count_if(where).alias("point_count"))
        )
    return counts_df.select(
        "factory", F.col("point_count").cast("double").alias(f"count_{scope.measure}")
    )


def resampled_mean(
    readings: DataFrame, scope: Scope, step: timedelta = RESAMPLE_STEP
) -> DataFrame:
    """Compute the mean of each factory's rounded values after linear resampling."""
    means_df = interpolate.resampled_means(
        _rounded_timestamp_means(readings, scope), FACTORY, step
    )
    return means_df.withColumnRenamed("value", f"avg_{scope.measure}")


ANALYSES: dict[str, Callable[[DataFrame, Scope], DataFrame]] = {
    "binned_percentiles": binned_percentiles,
    "above_fleet_average": above_fleet_average,
    "binned_average": binned_average,
    "gapfill_linear": partial(gapfill, method=Method.LINEAR),
    "gapfill_locf": partial(gapfill, method=Method.LOCF),
    "gapfill_constant": partial(gapfill, method=Method.CONSTANT),
    "gapfill_spline": partial(gapfill, method=Method.SPLINE),
    "resampled_average": resampled_average,
    "threshold_fraction": threshold_fraction,
    "below_threshold_after_warmup": below_threshold_after_warmup,
    "resampled_count": resampled_count,
    "resampled_mean": resampled_mean,
}
