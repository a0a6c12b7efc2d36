"""Column functions for time series stored as ``array<struct<time, value>>``.

Each series is held in a single row, so these functions never shuffle. For series too large for
one row, use ``tidewell.operators``, which works on one row per point.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewell.functions.numbers import is_finite, lerp
from tidewell.functions.times import micros_between, shift


def create_time_series(
    time: Column, value: Column, condition: Column | None = None
) -> Column:
    """Aggregate a group's points into a time-sorted series, optionally filtering by ``condition``.

    The group size must be bounded, for example by a time block or a fixed time grid.
    """
    include = time.isNotNull() & value.isNotNull()
    if condition is not None:
        include &= condition
    return F.sort_array(
        F.collect_list(
            F.when(include, F.struct(time.alias("time"), value.alias("value")))
        )
    )


def oldest_time(series: Column) -> Column:
    """Return the earliest timestamp in a series, or null if there is none."""
    return F.array_min(series["time"])


def usable_values(series: Column) -> Column:
    """Return the finite values with non-null timestamps, sorted by time. Ties keep their original order."""
    indexed = F.transform(
        series,
        lambda point, idx: F.struct(
            point["time"].alias("time"), idx.alias("at"), point["value"].alias("value")
        ),
    )
    valid_points = F.filter(
        indexed, lambda point: point["time"].isNotNull() & is_finite(point["value"])
    )
    return F.sort_array(valid_points)["value"]


def points_below(series: Column, threshold: float, warmup: timedelta) -> Column:
    """Return points below ``threshold`` and more than ``warmup`` after the series start, preserving order."""

    def filter_points(cutoff: Column) -> Column:
        return F.filter(
            series,
            lambda point: is_finite(point["value"])
            & (point["value"] < threshold)
            & (point["time"] > cutoff),
        )

    return _let(shift(oldest_time(series), warmup), filter_points)


def sparkline(series: Column, num_points: int) -> Column:
    """Resample a series to ``num_points`` evenly spaced points using linear interpolation.

    The result spans the first to the last valid point, and is null if there are no valid points.
    """

    def interpolate_at(points: Column, time: Column) -> Column:
        def mean_at(ts: Column) -> Column:
            values = F.filter(points, lambda point: point["time"] == ts)["value"]
            return _let(
                values,
                lambda arr: F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)
                / F.size(arr),
            )

        def interpolate_between(bounds: Column) -> Column:
            fraction = F.try_divide(
                micros_between(bounds[0], time), micros_between(bounds[0], bounds[1])
            )
            return lerp(mean_at(bounds[0]), mean_at(bounds[1]), F.zeroifnull(fraction))

        prev_time = F.array_max(F.filter(points["time"], lambda ts: ts <= time))
        next_time = F.array_min(F.filter(points["time"], lambda ts: ts >= time))
        return _let(F.array(prev_time, next_time), interpolate_between)

    def resample(points: Column) -> Column:
        def build_time_grid(bounds: Column) -> Column:
            steps = F.sequence(F.lit(0), F.lit(num_points - 1))
            span_micros = micros_between(bounds[0], bounds[1])
            num_intervals = F.lit(num_points - 1)
            offsets = F.transform(
                steps,
                lambda step: F.call_function("div", span_micros * step, num_intervals),
            )
            return F.transform(
                offsets,
                lambda offset: F.timestamp_micros(F.unix_micros(bounds[0]) + offset),
            )

        grid = _let(
            F.array(oldest_time(points), F.array_max(points["time"])), build_time_grid
        )
        resampled = F.transform(
            grid,
            lambda ts: F.struct(
                ts.alias("time"), interpolate_at(points, ts).alias("value")
            ),
        )
        return F.when(F.size(points) > 0, resampled)

    return _let(
        F.filter(
            series, lambda point: point["time"].isNotNull() & is_finite(point["value"])
        ),
        resample,
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, binding it as a lambda argument so it is evaluated only once."""
    return F.transform(F.array(value), body)[0]


def summarize(series: Column, threshold: float, smoothing: float) -> Column:
    """Aggregate valid values into counts, the fraction above ``threshold``, the mean and a smoothed value.

    The smoothed value is the final exponential moving average, seeded with the first value and
    using ``smoothing`` as the weight of each new value.
    """
    state_type = (
        "struct<points:bigint,zeros:bigint,high:bigint,total:double,level:double>"
    )
    initial_state = F.struct(
        F.lit(0), F.lit(0), F.lit(0), F.lit(0.0), F.lit(None)
    ).cast(state_type)

    def update_state(state: Column, value: Column) -> Column:
        return F.struct(
            (state["points"] + 1).alias("points"),
            (state["zeros"] + (value == 0).cast("long")).alias("zeros"),
            (state["high"] + (value > threshold).cast("long")).alias("high"),
            (state["total"] + value).alias("total"),
            F.coalesce(
                state["level"] * (1 - smoothing) + value * smoothing, value
            ).alias("level"),
        )

    def finalize(state: Column) -> Column:
        return F.struct(
            state["points"].alias("point_count"),
            state["zeros"].alias("zero_count"),
            state["high"].alias("high_count"),
            F.try_divide(state["high"], state["points"]).alias("high_fraction"),
            F.try_divide(state["total"], state["points"]).alias("avg_value"),
            state["level"].alias("smoothed"),
        )

    return F.aggregate(
        F.coalesce(usable_values(series), F.array()),
        initial_state,
        update_state,
        finalize,
    )
