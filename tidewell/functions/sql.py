"""Time-series functions for Spark SQL queries.

Spark already provides ``sequence``, ``filter``, ``reduce``, ``inline`` and ``approx_percentile``, and
``sort_array(collect_list(struct(time, value)))`` builds a series. ``register_functions`` adds::

    bin_time(time, INTERVAL 15 SECONDS)      ago(INTERVAL 2 HOURS)
    interpolate_linear(series, times)        interpolate_spline_cubic(series, times)
    interpolate_locf(series, times)          interpolate_fill(series, times, constant)

The interpolation functions take a series and any array of timestamps, and return a series. Their
results match ``tidewell.operators.interpolate``, which should be used for series too large for one row.
"""

from collections.abc import Callable
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tidewell.functions.times import epoch_micros
from tidewell.session import register_pickle_by_value

register_pickle_by_value(__name__)

_SERIES_TYPE = "array<struct<time:timestamp,value:double>>"


def register_functions(spark: SparkSession, now: datetime | None = None) -> None:
    """Register the SQL functions in a session. ``ago`` is relative to ``now`` (default: each query's start time)."""
    now_micros = (
        "unix_micros(current_timestamp())" if now is None else epoch_micros(now)
    )
    span_micros = "CAST(CAST(span AS DECIMAL(24, 6)) * 1000000 AS BIGINT)"
    spark.sql(f"""CREATE OR REPLACE TEMPORARY FUNCTION ago(span INTERVAL DAY TO SECOND)
                  RETURN timestamp_micros({now_micros} - {span_micros})""")
    spark.sql(
        f"""CREATE OR REPLACE TEMPORARY FUNCTION bin_time(moment TIMESTAMP, span INTERVAL DAY TO SECOND)
                  RETURN timestamp_micros(unix_micros(moment) - pmod(unix_micros(moment), {span_micros}))"""
    )
    for name, interpolator in {
        "linear": _interpolate_linear,
        "spline_cubic": _interpolate_spline,
        "locf": _interpolate_locf,
        "fill": _interpolate_constant,
    }.items():
        spark.udf.register(
            f"interpolate_{name}",
            F.arrow_udf(_vectorize_interpolator(interpolator), _SERIES_TYPE),
        )


def _vectorize_interpolator(
    interpolator: Callable[..., np.ndarray],
) -> Callable[..., pa.Array]:
    """Wrap ``interpolator(times, values, wanted, ...)`` for use as an Arrow UDF. NaN represents null internally."""

    def interpolate_row(
        series: pa.ListScalar, wanted: pa.ListScalar, *constants: pa.Scalar
    ) -> pa.StructArray:
        points = series.values.drop_null()
        points = points.filter(points.field(0).is_valid())
        values = (
            points.field(1)
            .cast(pa.float64(), safe=False)
            .to_numpy(zero_copy_only=False)
        )
        finite_mask = np.isfinite(values)
        times, time_idx = np.unique(
            points.field(0).cast(pa.int64()).to_numpy()[finite_mask],
            return_inverse=True,
        )
        means = np.bincount(time_idx, values[finite_mask]) / np.bincount(time_idx)
        grid = wanted.values.drop_null()
        interpolated = interpolator(
            times,
            means,
            grid.cast(pa.int64()).to_numpy(),
            *(arg.as_py() for arg in constants),
        )
        return pa.StructArray.from_arrays(
            [grid, pa.array(interpolated, from_pandas=True)], ["time", "value"]
        )

    def interpolate(
        series: pa.Array, wanted: pa.Array, *constants: pa.Array
    ) -> pa.Array:
        point_type = pa.struct({"time": wanted.type.value_type, "value": pa.float64()})
        rows = zip(series, wanted, *constants)
        results = [
            interpolate_row(*row) if row[0].is_valid and row[1].is_valid else None
            for row in rows
        ]
        return pa.array(results, pa.list_(point_type))

    return interpolate


def _interpolate_locf(
    times: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    return np.append(np.nan, values)[np.searchsorted(times, wanted, "right")]


def _interpolate_constant(
    times: np.ndarray, values: np.ndarray, wanted: np.ndarray, constant: float | None
) -> np.ndarray:
    return np.where(
        np.isin(wanted, times),
        _interpolate_locf(times, values, wanted),
        np.float64(constant),
    )


def _interpolate_linear(
    times: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    return (
        np.interp(wanted, times, values, np.nan, np.nan)
        if len(times)
        else np.full(len(wanted), np.nan)
    )


def _interpolate_spline(
    times: np.ndarray, values: np.ndarray, wanted: np.ndarray
) -> np.ndarray:
    if len(times) < 3:
        return _interpolate_linear(times, values, wanted)
    widths = np.diff(times).astype(float)
    dt_prev = widths[:-1]
    dt_next = widths[1:]
    slope_diffs = np.diff(np.diff(values) / widths)
    # Each Jacobi iteration at least halves the error in the second derivatives.
    d2y = np.zeros(len(times))
    for _ in range(100):
        d2y[1:-1] = (6 * slope_diffs - dt_prev * d2y[:-2] - dt_next * d2y[2:]) / (
            2 * (dt_prev + dt_next)
        )
    segment = np.clip(np.searchsorted(times, wanted, "right") - 1, 0, len(widths) - 1)
    fraction = (wanted - times[segment]) / widths[segment]
    curvature = (2 - fraction) * d2y[segment] + (1 + fraction) * d2y[segment + 1]
    return (
        _interpolate_linear(times, values, wanted)
        - fraction * (1 - fraction) * curvature * widths[segment] ** 2 / 6
    )
