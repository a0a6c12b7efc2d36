"""Time series simplification using the Douglas-Peucker algorithm (Douglas and Peucker, 1973).

Each segment between two retained points is split at its maximum-error point until all errors are within tolerance.
A series is divided into fixed-size chunks (slabs). In each pass, a task loads a segment's first and last slabs in
full, and only an outline of each interior slab, which gives an upper bound on that slab's error. The task keeps
splitting while the maximum-error point is in a fully loaded slab, and defers the rest to the next pass. A two-slab
series therefore finishes in one pass, and even a zigzag, which splits one point at a time, completes a slab per pass.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.operators.ordering import with_neighbours
from tidewell.session import register_pickle_by_value
from tidewell.sources import storage

register_pickle_by_value(__name__)

# Round errors to millionths before comparing, so floating-point noise does not affect which point is selected.
_ERROR_UNITS = 1e6
_OUTLINE_POINTS = 64
_NO_POSITION = -1
_POINT_SCHEMA = "struct<position:long,time:long,value:double>"


def simplify(
    points: DataFrame, keys: Sequence[str], max_error: float, task_points: int = 500_000
) -> DataFrame:
    """Downsample each series so that linear interpolation stays within ``max_error`` of every dropped point.

    Timestamps must be unique within a series. Each slab holds half of ``task_points``.
    """
    slab_size = max(task_points // 2, 1)
    tolerance = round(max_error * _ERROR_UNITS)
    point = F.struct("position", F.unix_micros("time").alias("time"), "value")
    slabs = storage.materialize(
        with_neighbours(points.select(*keys, "time", "value"), keys)
        .groupBy(
            F.struct(*keys).alias("series"),
            F.expr(f"position DIV {slab_size}").alias("slab"),
        )
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
    )
    endpoints = F.min(F.element_at("points", 1)).alias("start"), F.max(
        F.element_at("points", -1)
    ).alias("end")
    segments_df = slabs.groupBy("series").agg(*endpoints)
    retained_dfs = [
        segments_df.select(
            "series", F.array_distinct(F.array("start", "end")).alias("kept")
        )
    ]
    while True:
        splits_df = storage.materialize(
            _run_split_pass(segments_df, slabs, slab_size, tolerance)
        )
        retained_dfs.append(splits_df.select("series", "kept"))
        segments_df = splits_df.select("series", F.inline("left_over"))
        if segments_df.isEmpty():
            result_df = reduce(DataFrame.union, retained_dfs).select(
                "series", F.inline("kept")
            )
            return result_df.select(
                "series.*", F.timestamp_micros("time").alias("time"), "value"
            )


def _run_split_pass(
    segments_df: DataFrame, slabs: DataFrame, slab_size: int, tolerance: int
) -> DataFrame:
    """Run one pass, returning each segment's newly retained points (``kept``) and pending segments (``left_over``)."""
    first_slab = F.expr(f"(start.position + 1) DIV {slab_size}")
    last_slab = F.expr(f"(`end`.position - 1) DIV {slab_size}")
    is_interior_slab = (F.col("slab") > first_slab) & (F.col("slab") < last_slab)

    def is_interior_point(point: Column) -> Column:
        return (point["position"] > F.col("start.position")) & (
            point["position"] < F.col("end.position")
        )

    def split_batch(segments: pa.Array) -> pa.Array:
        return _split_segment_batch(segments, slab_size, tolerance)

    outline = F.arrow_udf(_compute_outlines, f"array<{_POINT_SCHEMA}>")(
        F.when(is_interior_slab, F.col("points")), "start", "end"
    )
    slab_points = F.struct(
        "slab",
        F.coalesce(outline, F.filter("points", is_interior_point)).alias("points"),
    ).alias("seen")
    split_udf = F.arrow_udf(
        split_batch,
        f"kept array<{_POINT_SCHEMA}>, left_over array<struct<start:{_POINT_SCHEMA},end:{_POINT_SCHEMA}>>",
    )
    interior_points = F.flatten(F.sort_array(F.collect_list("seen"))["points"])
    return (
        segments_df.filter(F.col("end.position") - F.col("start.position") > 1)
        .withColumn("slab", F.explode(F.sequence(first_slab, last_slab)))
        .join(slabs, ["series", "slab"])
        .select("series", "start", "end", slab_points)
        .groupBy("series", "start", "end")
        .agg(
            F.concat(F.array("start"), interior_points, F.array("end")).alias("points")
        )
        .select("series", split_udf("points").alias("splits"))
        .select("series", "splits.*")
    )


def _interpolation_errors(
    times: np.ndarray, values: np.ndarray, start: tuple, end: tuple
) -> np.ndarray:
    """Return each point's vertical distance, in millionths, from the line through two ``(time, value)`` endpoints."""
    fraction = (times - start[0]) / (end[0] - start[0])
    return np.rint(
        np.abs(values - (start[1] + (end[1] - start[1]) * fraction)) * _ERROR_UNITS
    )


def _compute_outlines(slabs: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    """Return each slab's maximum-error point with its convex hull, or its bounding box if the hull is too large."""

    def compute_outline(slab: pa.StructArray, start: dict, end: dict) -> list[tuple]:
        positions, times, values = (column.to_numpy() for column in slab.flatten())
        max_error_idx = _interpolation_errors(
            times, values, (start["time"], start["value"]), (end["time"], end["value"])
        ).argmax()
        outline_idx = np.unique(
            np.concatenate(
                [
                    [max_error_idx],
                    _upper_hull(times, values),
                    _upper_hull(times, -values),
                ]
            )
        )
        if len(outline_idx) <= _OUTLINE_POINTS:
            return list(
                zip(positions[outline_idx], times[outline_idx], values[outline_idx])
            )
        corners = [
            (_NO_POSITION, time, value)
            for time in times[[0, -1]]
            for value in (values.min(), values.max())
        ]
        return [
            *corners[:2],
            (positions[max_error_idx], times[max_error_idx], values[max_error_idx]),
            *corners[2:],
        ]

    rows = zip(slabs, starts.to_pylist(), ends.to_pylist())
    return pa.array(
        [
            compute_outline(slab.values, *endpoints) if slab.is_valid else None
            for slab, *endpoints in rows
        ],
        slabs.type,
    )


def _upper_hull(times: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the upper convex hull's vertex indices. Iterations are capped, so some points below it may remain."""
    hull = np.arange(len(times))
    for _ in range(_OUTLINE_POINTS):
        slopes = np.diff(values[hull]) / np.diff(times[hull])
        hull = np.delete(hull, 1 + np.flatnonzero(slopes[:-1] <= slopes[1:]))
    return hull


def _split_segment_batch(
    segments: pa.Array, slab_size: int, tolerance: int
) -> pa.StructArray:
    points = segments.flatten()
    offsets = segments.offsets.to_numpy() - segments.offsets[0].as_py()
    positions, times, values = (column.to_numpy() for column in points.flatten())
    starts = offsets[:-1]
    ends = offsets[1:] - 1
    slab_ids = positions // slab_size
    is_loaded = (
        slab_ids
        == np.repeat(
            [slab_ids[starts + 1], slab_ids[ends - 1]], np.diff(offsets), axis=1
        )
    ).any(axis=0)
    is_loaded[starts] = is_loaded[ends] = True
    retained, (starts, ends) = _split_segments(
        times,
        values,
        np.stack([starts, ends]),
        tolerance,
        positions != _NO_POSITION,
        is_loaded,
    )
    pending = pa.StructArray.from_arrays(
        [points.take(starts), points.take(ends)], ["start", "end"]
    )
    outputs = ((retained, points.take(retained)), (starts, pending))
    columns = [
        pa.ListArray.from_arrays(np.searchsorted(indices, offsets), items)
        for indices, items in outputs
    ]
    return pa.StructArray.from_arrays(columns, ["kept", "left_over"])


def _split_segments(
    times: np.ndarray,
    values: np.ndarray,
    segments: np.ndarray,
    tolerance: int,
    is_observed: np.ndarray,
    is_loaded: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted indices of retained points, and the start and end indices of pending segments.

    Each iteration splits all segments at once. The first split is exact in any slab, because the outlines
    include the maximum-error points for the initial segment.
    """
    retained = [segments[0, :0]]
    pending = [segments[:, :0]]
    is_first_split = True
    while (segments := segments[:, segments[1] - segments[0] > 1]).size:
        sizes = segments[1] - segments[0] - 1
        offsets = np.cumsum(sizes) - sizes
        start, end = np.repeat(segments, sizes, axis=1)
        interior_idx = start + 1 + np.arange(sizes.sum()) - np.repeat(offsets, sizes)
        errors = _interpolation_errors(
            times[interior_idx],
            values[interior_idx],
            (times[start], values[start]),
            (times[end], values[end]),
        )
        errors[is_first_split & ~is_observed[interior_idx]] = -1
        max_errors = np.maximum.reduceat(errors, offsets)
        split_idx = np.minimum.reduceat(
            np.where(errors == np.repeat(max_errors, sizes), interior_idx, end), offsets
        )
        can_split = (max_errors > tolerance) & (is_first_split | is_loaded[split_idx])
        (starts, ends), split_idx = segments[:, can_split], split_idx[can_split]
        subsegments = np.hstack([[starts, split_idx], [split_idx, ends]])
        endpoints_loaded = is_loaded[subsegments].all(axis=0)
        retained.append(split_idx)
        pending += (
            segments[:, (max_errors > tolerance) & ~can_split],
            subsegments[:, ~endpoints_loaded],
        )
        segments = subsegments[:, endpoints_loaded]
        is_first_split = False
    return np.sort(np.concatenate(retained)), np.sort(np.hstack(pending), axis=1)
