"""Gap filling and resampling.

A series is never collected into an array. Each point looks up the next point and generates the
grid timestamps between the two, so the work is distributed as evenly as the points are.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import StrEnum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.functions.numbers import lerp
from tidewell.functions.times import (
    bin_time,
    timestamp_lit,
    micros_between,
    ceil_to_grid,
    shift,
    step_micros,
)
from tidewell.operators.keyed import repartition_by_row_count
from tidewell.operators.ordering import SLAB, with_neighbours
from tidewell.operators.spline import CHUNK_POINTS, spline_value, with_curvature

_TICKS_PER_ARRAY = 10_000
_MINUS_ONE_MICROSECOND = timedelta(microseconds=-1)


class Method(StrEnum):
    """Fill method for grid timestamps that have no observation."""

    LINEAR = "linear"
    SPLINE = "spline"
    LOCF = "locf"
    CONSTANT = "constant"


@dataclass(frozen=True)
class Grid:
    """Evenly spaced timestamps from ``start`` to ``stop``, inclusive.

    The bounds default to each series' first and last timestamp, extended by ``margin``. Steps are
    aligned to the start, or to the epoch if ``epoch_aligned`` is set.
    """

    step: timedelta
    start: datetime | None = None
    stop: datetime | None = None
    margin: timedelta = timedelta(0)
    epoch_aligned: bool = False

    def stretch(self) -> tuple[Column, Column]:
        """Return the first grid timestamp and inclusive upper bound of the range a ``with_neighbours`` row covers."""
        start = (
            timestamp_lit(self.start)
            if self.start
            else shift("first_time", -self.margin)
        )
        lower_bound = F.when(F.col("time") == F.col("first_time"), start).otherwise(
            F.greatest("time", start)
        )
        before_next = shift("next_time", _MINUS_ONE_MICROSECOND)
        if self.stop:
            upper_bound = F.least(before_next, timestamp_lit(self.stop))
        else:
            upper_bound = F.coalesce(before_next, shift("time", self.margin))
        return (
            ceil_to_grid(lower_bound, self.step, None if self.epoch_aligned else start),
            upper_bound,
        )


def explode_ticks(
    df: DataFrame, start: Column, end: Column, step: timedelta, output_col: str = "tick"
) -> DataFrame:
    """Explode each row into one row per timestamp ``start``, ``start + step``, ... up to ``end``.

    Rows with an empty range are dropped. Long ranges are generated in chunks, so a multi-year gap
    does not produce one huge array.
    """
    step_us = step_micros(step)
    chunk_us = step_us * _TICKS_PER_ARRAY
    return (
        df.withColumns({"_first": F.unix_micros(start), "_last": F.unix_micros(end)})
        .selectExpr(
            "*",
            f"explode(if(_first <= _last, sequence(_first, _last, {chunk_us}L), NULL)) AS _piece",
        )
        .selectExpr(
            "*",
            f"explode(sequence(_piece, least(_piece + {chunk_us - 1}L, _last), {step_us}L)) AS _tick",
        )
        .withColumn(output_col, F.timestamp_micros("_tick"))
        .drop("_first", "_last", "_piece", "_tick")
    )


def resample(
    points: DataFrame,
    keys: Sequence[str],
    grid: Grid,
    methods: Method | Mapping[str, Method] = Method.LINEAR,
    fill_value: float | None = None,
    slab: timedelta | None = SLAB,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Resample each series onto ``grid``. Timestamps must be unique within a series.

    ``methods`` is either a single method, which produces a ``value`` column, or a mapping of output
    column to method. All methods return the observed value where one exists. Outside the observed
    range, linear and spline return null, LOCF carries the last value forward, and constant returns
    ``fill_value``. Use ``keep`` to include the series' ``first_time`` and ``last_time`` in the
    output. See ``with_neighbours`` for ``slab``.
    """
    methods_by_col = methods if isinstance(methods, Mapping) else {"value": methods}
    neighbours_df = with_neighbours(points.select(*keys, "time", "value"), keys, slab)
    if Method.SPLINE in methods_by_col.values():
        neighbours_df = with_curvature(
            neighbours_df, keys, CHUNK_POINTS if slab else None
        )
    return explode_ticks(neighbours_df, *grid.stretch(), grid.step).select(
        *keys,
        F.col("tick").alias("time"),
        *[
            _value_at_tick(Method(method), fill_value).alias(name)
            for name, method in methods_by_col.items()
        ],
        *keep,
    )


def _interpolation_fraction(offset_us: Column) -> Column:
    return offset_us / micros_between("time", "next_time")


def _interpolate_linear(offset_us: Column) -> Column:
    return lerp(F.col("value"), F.col("next_value"), _interpolation_fraction(offset_us))


def _value_at_tick(method: Method, fill_value: float | None) -> Column:
    offset_us = micros_between("time", "tick")
    observed = F.when(offset_us == 0, F.col("value"))
    match method:
        case Method.LINEAR:
            return observed.when(offset_us > 0, _interpolate_linear(offset_us))
        case Method.SPLINE:
            return observed.when(
                offset_us > 0, spline_value(_interpolation_fraction(offset_us))
            )
        case Method.LOCF:
            return F.when(offset_us >= 0, F.col("value"))
        case Method.CONSTANT:
            return observed.otherwise(F.lit(fill_value).cast("double"))


def resampled_means(
    points: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Compute each series' mean ``value`` after linear resampling from its first timestamp.

    The grid is never built: values between two points are linear, so their mean equals the value
    at the midpoint of their grid timestamps.
    """
    start, end = Grid(step).stretch()
    step_us = step_micros(step)
    tick_count = F.floor(micros_between(start, end) / step_us) + 1
    midpoint = F.col("offset") + (F.col("ticks") - 1) * (step_us / 2)
    return (
        with_neighbours(points, keys)
        .withColumns({"offset": micros_between("time", start), "ticks": tick_count})
        .groupBy(*keys)
        .agg(
            (
                F.sum(
                    F.coalesce(_interpolate_linear(midpoint), "value") * F.col("ticks")
                )
                / F.sum("ticks")
            ).alias("value")
        )
    )


def resampled_counts(
    points: DataFrame, keys: Sequence[str], step: timedelta
) -> DataFrame:
    """Compute each series' ``point_count`` after resampling from its first timestamp, using only its time span."""
    span_us = micros_between(F.min("time"), F.max("time"))
    return points.groupBy(*keys).agg(
        (F.floor(span_us / step_micros(step)) + 1).alias("point_count")
    )


def carry_forward(
    points: DataFrame, keys: Sequence[str], step: timedelta, max_age: timedelta
) -> DataFrame:
    """Forward-fill ``value`` and its ``observed_at`` onto an epoch-aligned grid for up to ``max_age``.

    Timestamps must be unique within a series. Only the latest point at each grid timestamp is
    needed, so high-frequency series are reduced to one point per step before sorting.
    """
    latest_df = points.groupBy(*keys, ceil_to_grid("time", step).alias("_from")).agg(
        F.max_by("value", "time").alias("value"), F.max("time").alias("observed_at")
    )
    superseded_at = F.lead("_from").over(Window.partitionBy(*keys).orderBy("_from"))
    valid_to = F.least(
        shift(superseded_at, _MINUS_ONE_MICROSECOND), shift("observed_at", max_age)
    )
    return explode_ticks(latest_df, F.col("_from"), valid_to, step, "time").select(
        *keys, "time", "value", "observed_at"
    )


def align_measures(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str], step: timedelta
) -> DataFrame:
    """Pivot measures into columns, linearly interpolated on an epoch-aligned grid over each key's full time span.

    ``points`` must have a ``measure_name`` column and unique timestamps per key and measure. A measure
    is null outside its own time span. The grid can be much larger than the input, so its row count
    is estimated first to size the partitions.
    """
    spans_df = points.groupBy(*keys).agg(
        F.min("time").alias("first_time"), F.max("time").alias("last_time")
    )
    grid_df = explode_ticks(
        spans_df, ceil_to_grid("first_time", step), F.col("last_time"), step, "time"
    )
    tick_count = (
        spans_df.agg(
            F.sum(
                F.floor(micros_between("first_time", "last_time") / step_micros(step))
                + 1
            )
        ).first()[0]
        or 0
    )
    resampled_df = resample(
        points, [*keys, "measure_name"], Grid(step, epoch_aligned=True)
    )
    resampled_df = resampled_df.unionByName(
        grid_df.select(*keys, "time"), allowMissingColumns=True
    )
    return (
        repartition_by_row_count(
            resampled_df, [*keys, "time"], tick_count * (len(measures) + 1)
        )
        .groupBy(*keys, "time")
        .agg(
            *[
                F.max(F.when(F.col("measure_name") == name, F.col("value"))).alias(name)
                for name in measures
            ]
        )
    )


def time_weighted_means(
    points: DataFrame, keys: Sequence[str], bin_width: timedelta
) -> DataFrame:
    """Compute the trapezoidal time-weighted mean per series and bin. Timestamps must be unique within a series."""
    segments_df = with_neighbours(points, keys).filter(F.col("next_time").isNotNull())
    binned_df = explode_ticks(
        segments_df,
        bin_time("time", bin_width),
        shift("next_time", _MINUS_ONE_MICROSECOND),
        bin_width,
        "binned_timestamp",
    )
    start_us = micros_between("time", F.greatest("time", "binned_timestamp"))
    end_us = micros_between(
        "time", F.least("next_time", shift("binned_timestamp", bin_width))
    )
    covered_us = F.sum(end_us - start_us)
    return binned_df.groupBy(*keys, "binned_timestamp").agg(
        (covered_us / 1e6).alias("covered_seconds"),
        (
            F.sum(_interpolate_linear((start_us + end_us) / 2) * (end_us - start_us))
            / covered_us
        ).alias("weighted_avg"),
    )


def leave_one_out_errors(
    bins: DataFrame, keys: Sequence[str], fill_value: float
) -> DataFrame:
    """Compute leave-one-out errors per series and ``method`` by estimating each interior bin from its neighbours."""
    fraction = micros_between("previous_time", "time") / micros_between(
        "previous_time", "next_time"
    )
    estimates = {
        Method.LINEAR: lerp(F.col("previous_value"), F.col("next_value"), fraction),
        Method.LOCF: F.col("previous_value"),
        Method.CONSTANT: F.lit(fill_value),
    }

    def build_error_metrics(method: Method) -> Column:
        abs_error = F.abs(estimates[method] - F.col("value"))
        return F.struct(
            F.lit(method.value).alias("method"),
            F.count("*").alias("case_count"),
            F.avg(abs_error).alias("mean_abs_error"),
            F.max(abs_error).alias("max_abs_error"),
        )

    return (
        with_neighbours(bins, keys, slab=None)
        .filter(F.col("previous_time").isNotNull() & F.col("next_time").isNotNull())
        .groupBy(*keys)
        .agg(F.array(*map(build_error_metrics, estimates)).alias("scores"))
        .select(*keys, F.inline("scores"))
    )
