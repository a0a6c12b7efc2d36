"""Test resampling against a NumPy reference implementation that processes each series unpartitioned."""

import random
from datetime import timedelta

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import POINTS_SCHEMA, assert_rows, at, make_df, collect_tuples
from tidewell.functions.sql import register_functions
from tidewell.functions.times import DAY, SECOND
from tidewell.operators.interpolate import Grid, Method, resample, resampled_means
from tidewell.operators.ordering import with_neighbours
from tidewell.operators.spline import with_curvature

KEY = ["factory"]
ALL_METHODS = {method.value: method for method in Method}


def spline_second_derivatives(times, values):
    """Solve the full linear system for the second derivatives of the natural cubic spline."""
    widths = np.diff(times)
    matrix = np.eye(len(times))
    rhs = np.zeros(len(times))
    for i in range(1, len(times) - 1):
        matrix[i, i - 1 : i + 2] = (
            widths[i - 1],
            2 * (widths[i - 1] + widths[i]),
            widths[i],
        )
    rhs[1:-1] = 6 * np.diff(np.diff(values) / widths)
    return np.linalg.solve(matrix, rhs)


def by_hand(series: dict[float, float], grid) -> list[tuple]:
    """Return the expected (time, linear, spline, forward fill, constant fill) row for each grid time in seconds."""
    times, values = map(np.array, zip(*sorted(series.items())))
    curvatures = spline_second_derivatives(times, values)
    rows = []
    for grid_time in grid:
        i = np.searchsorted(times, grid_time, "right") - 1
        linear = spline = series.get(grid_time)
        if times[0] < grid_time < times[-1]:
            width = times[i + 1] - times[i]
            elapsed = grid_time - times[i]
            slope = (values[i + 1] - values[i]) / width - width * (
                2 * curvatures[i] + curvatures[i + 1]
            ) / 6
            linear = np.interp(grid_time, times, values)
            spline = np.polyval(
                [
                    (curvatures[i + 1] - curvatures[i]) / (6 * width),
                    curvatures[i] / 2,
                    slope,
                    values[i],
                ],
                elapsed,
            )
        rows.append(
            (
                at(grid_time),
                linear,
                spline,
                values[i] if i >= 0 else None,
                series.get(grid_time, -1.0),
            )
        )
    return rows


def make_points_df(spark, series_by_key: dict):
    rows = [
        (key, at(time), value)
        for key, series in series_by_key.items()
        for time, value in series.items()
    ]
    return make_df(spark, POINTS_SCHEMA, rows)


def random_series(size: int, span: int = 400) -> dict[float, float]:
    rng = random.Random(size)
    return {
        time / 4: rng.uniform(-50, 150) for time in rng.sample(range(-span, span), size)
    }


SERIES = {
    None: random_series(40),
    "": random_series(1),
    "two": random_series(2),
    "dense": random_series(300),
}


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.integers(-200, 200), st.floats(-1e3, 1e3), min_size=1),
        min_size=8,
        max_size=20,
    ),
    st.integers(1, 40),
    st.sampled_from([3 * SECOND, 60 * SECOND, None]),
)
def test_all_methods_match_numpy_for_any_bucket_width(
    spark, generated_series, step, bucket_width
):
    series_by_key = {str(i): series for i, series in enumerate(generated_series)}
    expected = [
        (key, *row)
        for key, series in series_by_key.items()
        for row in by_hand(series, range(min(series), max(series) + 1, step))
    ]
    resampled_df = resample(
        make_points_df(spark, series_by_key),
        KEY,
        Grid(step * SECOND),
        ALL_METHODS,
        -1.0,
        bucket_width,
    )
    assert_rows(resampled_df, expected, tolerance=1e-7)


@pytest.mark.parametrize(
    ("start", "stop"), [(-150, 151), (-20, 33), (-300, -200), (200, 300), (5, 4)]
)
def test_resample_handles_wider_narrower_and_disjoint_grids(spark, start, stop):
    expected = [
        (key, *row)
        for key, series in SERIES.items()
        for row in by_hand(series, range(start, stop + 1, 7))
    ]
    grid = Grid(7 * SECOND, at(start), at(stop))
    assert_rows(
        resample(
            make_points_df(spark, SERIES), KEY, grid, ALL_METHODS, -1.0, 10 * SECOND
        ),
        expected,
    )


def test_sql_functions_match_numpy(spark):
    register_functions(spark, now=at(150))
    series_df = (
        make_points_df(spark, SERIES)
        .groupBy("factory")
        .agg(F.collect_list(F.struct("time", "value")).alias("series"))
    )
    resampled_df = spark.sql(
        """
        SELECT factory, inline(arrays_zip(grid, interpolate_linear(series, grid).value,
               interpolate_spline_cubic(series, grid).value, interpolate_locf(series, grid).value,
               interpolate_fill(series, grid, -1.0).value)) AS (time, linear, spline, locf, constant)
        FROM (SELECT *, sequence(bin_time(ago(INTERVAL 299 SECONDS), INTERVAL 2.5 SECONDS), ago(INTERVAL 0 HOURS),
                                 INTERVAL 7 SECONDS) AS grid FROM {packed})""",
        packed=series_df,
    )
    expected = [
        (key, *row)
        for key, series in SERIES.items()
        for row in by_hand(series, range(-150, 151, 7))
    ]
    assert_rows(resampled_df, expected)


def test_sql_functions_handle_edge_case_series(spark):
    register_functions(spark)
    grid = [at(0), at(5), at(99)]
    dirty_points = [
        (at(10), 4.0),
        None,
        (None, 1.0),
        (at(0), 1.0),
        (at(0), 3.0),
        (at(7), None),
        (at(8), float("nan")),
    ]
    schema = "series array<struct<time:timestamp,value:double>>, grid array<timestamp>"
    df = make_df(
        spark,
        schema,
        [
            (dirty_points, grid),
            ([], grid),
            (None, grid),
            (dirty_points, None),
            (dirty_points, []),
        ],
    )
    for method in ("linear", "spline_cubic"):
        expected = [([2.0, 3.0, None],), ([None] * 3,), (None,), (None,), ([],)]
        assert (
            collect_tuples(df.selectExpr(f"interpolate_{method}(series, grid).value"))
            == expected
        )


def test_chunked_spline_matches_full_solution(spark):
    rng = random.Random(3)
    times = np.cumsum([rng.choice([1 / 64, 1, 4096]) for _ in range(700)])
    values = np.array([rng.uniform(0, 100) for _ in times])
    neighbours_df = with_neighbours(
        make_points_df(spark, {"busy": dict(zip(times, values))}), KEY
    )
    curvature_df = (
        with_curvature(neighbours_df, KEY, chunk_points=50)
        .orderBy("time")
        .select("curvature", "next_curvature")
    )
    expected = spline_second_derivatives(times, values).tolist()
    assert_rows(curvature_df, zip(expected, [*expected[1:], None]), ordered=True)


def test_resampled_means_match_average_over_full_grid(spark):
    points_df = make_points_df(spark, SERIES)
    step = timedelta(milliseconds=1300)
    assert_rows(
        resampled_means(points_df, KEY, step),
        resample(points_df, KEY, Grid(step)).groupBy(*KEY).avg("value"),
    )


def test_resample_fills_long_gap_completely(spark):
    filled_df = resample(
        make_points_df(spark, {"a": {0: 0.0, 3 * 86_400: 1.0}}), KEY, Grid(SECOND)
    )
    grid_size = 3 * DAY // SECOND + 1
    assert_rows(
        filled_df.agg(F.count("*"), F.count_distinct("time"), F.avg("value")),
        [(grid_size, grid_size, 0.5)],
    )


def test_neighbours_do_not_depend_on_time_bucketing(spark):
    points_df = make_points_df(spark, SERIES).withColumn(
        "note", F.when(F.col("value") > 50, "high")
    )
    assert_rows(
        with_neighbours(points_df, KEY, 4 * SECOND),
        with_neighbours(points_df, KEY, None),
    )
