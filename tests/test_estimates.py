"""Test sketches against exact results, iterative operators against brute force, and models on held-out rows."""

import math
import random
from collections import defaultdict
from unittest import mock

import numpy as np
import pytest

from tests.helpers import (
    POINTS_SCHEMA,
    assert_rows,
    at,
    collect_dicts,
    make_df,
    run_sql,
    collect_tuples,
)
from tidewell.functions.times import DAY, HOUR, MINUTE, SECOND
from tidewell.operators import clustering, forecast, sketches
from tidewell.operators.clipping import clipped_means
from tidewell.operators.outliers import moving_window_outliers
from tidewell.operators.simplify import simplify
from tidewell.plans import common_sql, estimates, estimates_sql, summaries
from tidewell.plans.common import NOW
from tidewell.plans.common_sql import (
    RECENT_STILL_WATER,
    STILL_WATER,
    binned,
    seconds,
    utc_date,
)
from tidewell.sources import storage

KEY = ["factory"]


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(estimated_df, key_count: int, exact, slack: float):
    """Check estimates to within ``slack`` percentile ranks. Rows of ``exact`` hold the keys, then a list of all values."""
    values_by_key = {row[:-1]: sorted(row[-1]) for row in collect_tuples(exact)}
    rows = collect_dicts(estimated_df)
    assert len(rows) == len(values_by_key)
    for row in rows:
        values = values_by_key[tuple(row.values())[:key_count]]
        assert row["value_count"] == len(values)
        assert (row.get("min_value", values[0]), row.get("max_value", values[-1])) == (
            values[0],
            values[-1],
        )
        for rank in (90, 95, 99):
            low, high = (
                values[math.ceil(len(values) * min(rank + offset, 100) / 100) - 1]
                for offset in (-slack, slack)
            )
            assert low <= row[f"p{rank}"] <= high


def test_fleet_percentiles(spark, folder):
    exact_sql = f"""SELECT measure_name, 'region', region, list(value) FROM {common_sql.POINTS} GROUP BY ALL
                UNION ALL SELECT measure_name, 'fleet', NULL, list(value) FROM {common_sql.POINTS} GROUP BY ALL"""
    assert_percentiles(
        estimates.approx_fleet_percentiles(spark, folder),
        3,
        run_sql(exact_sql, folder),
        slack=0.1,
    )


def test_daily_percentiles_from_hourly_summaries(spark, folder):
    exact_sql = f"SELECT measure_name, {utc_date()}, list(value) FROM {common_sql.POINTS} GROUP BY ALL"
    assert_percentiles(
        estimates.approx_percentile_rollup(spark, folder),
        2,
        run_sql(exact_sql, folder),
        slack=2,
    )


def test_delay_percentiles(spark, folder):
    exact_sql = f"SELECT factory, list({seconds('time', 'arrived_at')}) FROM readings GROUP BY ALL"
    assert_percentiles(
        summaries.delay_percentiles(spark, folder),
        1,
        run_sql(exact_sql, folder),
        slack=0.1,
    )


def test_active_factories(spark, folder):
    exact_sql = " UNION ALL ".join(
        f"""SELECT measure_name, '{grain}', {binned(width)}, count(*), count(DISTINCT factory)
            FROM readings WHERE factory IS NOT NULL GROUP BY ALL"""
        for grain, width in {"hour": 3600, "day": 86_400}.items()
    )
    expected = {row[:-1]: row[-1] for row in collect_tuples(run_sql(exact_sql, folder))}
    actual = {
        row[:-1]: row[-1]
        for row in collect_tuples(estimates.approx_active_factories(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05)


def test_source_active_in_multiple_hours_is_counted_once_per_day(spark):
    df = spark.range(300_000).selectExpr(
        "string(id DIV 3) AS s", "timestamp_seconds(id % 3 * 3600) AS time"
    )
    active_df = sketches.estimate_active_sources(
        df, [], "s", {"hour": HOUR, "day": DAY}
    )
    assert [row["active"] for row in collect_dicts(active_df)] == pytest.approx(
        [100_000] * 4, rel=0.03
    )


def test_sigma_clipping_matches_numpy(spark):
    rng = np.random.default_rng(1)
    samples = {
        "heavy tails": rng.standard_cauchy(20_000),
        "far from zero": 1e9 + rng.standard_t(3, 20_000),
        "never settles": np.concatenate([np.zeros(20), 4.0 ** np.arange(30)]),
        "constant": np.full(7, 0.1),
        None: np.array([-3.0]),
    }
    expected = []
    for key, values in samples.items():
        inliers, passes = values, 0
        while (
            passes < 20
            and (
                is_outlier := np.abs(inliers - inliers.mean()) - 3 * inliers.std()
                > 1e-9
            ).any()
        ):
            inliers, passes = inliers[~is_outlier], passes + 1
        expected.append(
            (
                key,
                passes,
                len(inliers),
                len(values) - len(inliers),
                inliers.mean(),
                inliers.std(),
            )
        )
    points_df = make_df(
        spark,
        "factory string, value double",
        [(key, v) for key, values in samples.items() for v in values],
    )
    assert expected[2][1] == 20
    assert_rows(clipped_means(points_df, KEY), expected, tolerance=1e-7)


def reference_downsample(points: list[tuple], max_error: float) -> list[tuple]:
    """Simplify one (key, time, value) series with recursive Ramer-Douglas-Peucker, using vertical distance."""
    (_, start, first), (_, end, last) = points[0], points[-1]
    errors = [
        round(abs(v - (first + (last - first) * ((t - start) / (end - start)))), 6)
        for _, t, v in points[1:-1]
    ]
    if not errors or max(errors) <= max_error:
        return points if len(points) == 1 else [points[0], points[-1]]
    split_index = errors.index(max(errors)) + 1
    return reference_downsample(points[: split_index + 1], max_error)[
        :-1
    ] + reference_downsample(points[split_index:], max_error)


def group_by_series(rows) -> list[list[tuple]]:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return list(groups.values())


def test_simplify_series_matches_reference(spark, folder):
    points = collect_tuples(
        run_sql(
            f"SELECT factory, time, avg(value) FROM {RECENT_STILL_WATER} GROUP BY ALL",
            folder,
        )
    )
    expected = [
        point
        for series in group_by_series(points)
        for point in reference_downsample(series, 10)
    ]
    assert_rows(estimates.simplify_series(spark, folder), expected)


def test_simplify_matches_reference_when_series_exceeds_task_size(spark):
    rng = random.Random(2)
    noisy_points = [
        (None, at(t), float(round(40 * math.sin(t / 25)) + rng.randrange(5)))
        for t in range(300)
    ]
    noisy_points += [("noise", at(t), float(rng.randrange(30))) for t in range(250)]
    flat_points = [("flat", at(t), 2.0 * (t % 2)) for t in range(201)]
    points = [*noisy_points, *flat_points, ("short", at(0), 1.0)]
    expected = [
        point
        for series in group_by_series(points)
        for point in reference_downsample(series, 2)
    ]
    assert_rows(
        simplify(
            make_df(spark, POINTS_SCHEMA, points), KEY, max_error=2, task_points=90
        ),
        expected,
    )


def test_simplify_bounds_pass_count_for_zigzag_series(spark):
    zigzag = [("zigzag", at(t), 50.0 * (t % 2) + t / 8) for t in range(600)]
    parabola = [("bowl", at(t), (t - 200) ** 2 / 100) for t in range(450)]
    expected = [*reference_downsample(zigzag, 2), *reference_downsample(parabola, 2)]
    with mock.patch.object(
        storage, "materialize", wraps=storage.materialize
    ) as materialize_spy:
        assert_rows(
            simplify(
                make_df(spark, POINTS_SCHEMA, zigzag + parabola),
                KEY,
                max_error=2,
                task_points=200,
            ),
            expected,
        )
    assert materialize_spy.call_count <= 1 + 600 // 100


def test_clustering_raises_if_not_converged(spark):
    profiles_df = make_df(
        spark,
        "factory string, profile array<double>",
        [(str(n), [0.0, n**4]) for n in range(6)],
    )
    with pytest.raises(RuntimeError, match="not settled"):
        clustering.cluster_profiles(profiles_df, KEY, 2, clusters=2, max_steps=1)
    clustered_df = clustering.cluster_profiles(profiles_df, KEY, 2, clusters=2)
    assert_rows(
        clustered_df.select("factory", "cluster_no"),
        [(str(n), int(n >= 4)) for n in range(6)],
    )


def test_outlier_baselines_are_numerically_stable_with_large_offset_and_spike(spark):
    rng = random.Random(4)
    points = [
        (rng.randrange(600) * 5, 1e9 + rng.choice([*[0, 1] * 30, 4, 9]))
        for _ in range(900)
    ] + [(700, 1e15)]
    expected = []
    for reading_id, (time, value) in enumerate(points):
        baseline = np.array(
            [
                other_value
                for other_time, other_value in points
                if time - 600 <= other_time < time
            ]
        )
        if len(baseline) >= 10 and abs(value - baseline.mean()) > max(
            1, 4 * baseline.std()
        ):
            expected.append(
                (None, at(time), value, reading_id, len(baseline), baseline.mean())
            )
    rows = [
        (None, at(time), value, reading_id)
        for reading_id, (time, value) in enumerate(points)
    ]
    df = make_df(spark, f"{POINTS_SCHEMA}, reading_id bigint", rows + rows[::3])
    assert len(expected) > 5
    assert_rows(
        moving_window_outliers(df, KEY, 10 * MINUTE, 10, 1, 4),
        expected,
        tolerance=1e-12,
    )


def test_forecast_matches_least_squares_on_held_out_hour(spark, folder):
    bins = collect_tuples(
        run_sql(
            f"SELECT factory, {binned(30)}, avg(value) FROM {STILL_WATER} GROUP BY ALL",
            folder,
        )
    )
    features_by_row = {
        row: [1, *(lag_row[2] for lag_row in series[i - 3 : i])]
        for series in group_by_series(bins)
        for i, row in enumerate(series)
        if i >= 3 and row[1] - series[i - 3][1] <= 10 * MINUTE
    }
    train_rows = [row for row in features_by_row if row[1] < NOW - HOUR]
    weights = np.linalg.lstsq(
        [features_by_row[row] for row in train_rows], [row[2] for row in train_rows]
    )[0]
    expected = [
        (*row, features[-1], weights @ features)
        for row, features in features_by_row.items()
        if row[1] >= NOW - HOUR
    ]
    assert_rows(estimates.next_bin_forecast(spark, folder), expected, tolerance=1e-7)
    actual, previous, predicted = np.array([row[2:] for row in expected]).T
    assert np.linalg.norm(predicted - actual) < np.linalg.norm(previous - actual)


@pytest.mark.parametrize(
    ("train_before", "predicted"), [(0, [5, 5, 5, 100]), (150, [5, 5])]
)
def test_forecast_handles_empty_or_constant_training_data(
    spark, train_before, predicted
):
    bins_df = make_df(
        spark,
        POINTS_SCHEMA,
        [("a", at(30 * i), value) for i, value in enumerate([5.0] * 5 + [100.0, 7.0])],
    )
    forecasts_df = forecast.next_bin_forecasts(
        bins_df, KEY, at(train_before), 3, 10 * MINUTE
    ).orderBy("time")
    assert [row["predicted"] for row in collect_dicts(forecasts_df)] == predicted


@pytest.mark.parametrize(
    ("tables", "allowed_ratio"), [("sample_dir", 0.9), ("awkward_dir", 1.1)]
)
def test_learned_gap_filling_against_least_squares_on_held_out_bins(
    spark, request, tables, allowed_ratio
):
    def compute_test_mae(bins) -> float:
        test_rows = [row for row in bins.to_pylist() if row["bin_role"] == "test"]
        return np.mean([abs(row["estimate"] - row["observed"]) for row in test_rows])

    data_dir = request.getfixturevalue(tables)
    learned = estimates.learned_gapfill(spark, data_dir).toArrow()
    baseline = run_sql(estimates_sql.LEAST_SQUARES_GAPFILL, data_dir)
    assert_rows(learned.drop_columns("estimate"), baseline.drop_columns("estimate"))
    assert np.isfinite(learned["estimate"].to_numpy()).all()
    assert compute_test_mae(learned) <= allowed_ratio * compute_test_mae(baseline)


def test_held_out_bins_are_excluded_from_training(spark):
    power = [("a", at(30 * i), float(i), "power") for i in range(20)]
    water = [
        ("a", at(30 * i), 1e6 if i % 5 == 0 else 2.0 * i + 1, "water")
        for i in range(19)
    ]
    points_df = make_df(spark, f"{POINTS_SCHEMA}, measure_name string", power + water)
    bins_df = forecast.estimate_from_measure(
        points_df, KEY, "water", "power", 30 * SECOND, 150 * SECOND, 10
    )
    roles = ["test", *["train"] * 4] * 4
    assert_rows(
        bins_df.select("bin_role", "estimate"),
        zip([*roles[:19], "gap"], (2.0 * i + 1 for i in range(20))),
    )


def assert_good_clusters(clustered_df, profiles: dict[str, np.ndarray]):
    rows = sorted(
        collect_dicts(clustered_df),
        key=lambda row: (
            np.subtract(*profiles[row["factory"]][[-1, 0]]),
            row["factory"],
        ),
    )
    assert len(rows) == len(profiles)
    vectors = np.array([profiles[row["factory"]] for row in rows])

    def compute_centroid_distances(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cluster_ids, cluster_indices = np.unique(labels, return_inverse=True)
        squared_distances = np.array(
            [
                ((vectors - vectors[labels == cluster_id].mean(0)) ** 2).sum(1)
                for cluster_id in cluster_ids
            ]
        )
        return squared_distances[
            cluster_indices, np.arange(len(rows))
        ], squared_distances.min(0)

    assigned_distances, nearest_distances = compute_centroid_distances(
        np.array([row["cluster_no"] for row in rows])
    )
    assert {row["cluster_no"] for row in rows} <= {0, 1, 2, 3}
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-10
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-12) >= 0.98
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(np.arange(len(rows)) * 4 // len(rows))[0].sum()
        + 1e-12
    )


def test_factory_clusters(spark, folder):
    means_sql = f"""
        SELECT factory, list(mean ORDER BY bin)
        FROM (SELECT factory, {binned(900)} AS bin, avg(value) AS mean FROM {STILL_WATER} GROUP BY ALL)
        WHERE bin >= {common_sql.NOW} - INTERVAL 2 HOURS AND bin < {common_sql.NOW}
        GROUP BY factory HAVING count(*) = 8 AND avg(mean) > 0"""
    means_by_factory = dict(collect_tuples(run_sql(means_sql, folder)))
    clustered_df = estimates.factory_profile_clusters(spark, folder)
    assert_rows(
        clustered_df.select("factory", "mean_level"),
        [(name, np.mean(means)) for name, means in means_by_factory.items()],
    )
    assert_good_clusters(
        clustered_df,
        {
            name: np.array(means) / np.mean(means)
            for name, means in means_by_factory.items()
        },
    )


@pytest.mark.parametrize(("count", "noise"), [(1, 0.1), (3, 0.1), (9, 0), (400, 0.1)])
def test_clusters_do_not_depend_on_partitioning(spark, count, noise):
    rng = np.random.default_rng(count)
    profiles = {
        f"f{i}": np.eye(3)[i % 3] + rng.normal(0, noise, 3) for i in range(count)
    }
    profiles_df = make_df(
        spark, "factory string, profile array<double>", profiles.items()
    )
    first_df, second_df = (
        clustering.cluster_profiles(profiles_df.repartition(num_partitions), KEY, 3, 4)
        for num_partitions in (1, 5)
    )
    assert_good_clusters(first_df, profiles)
    assert_rows(first_df, second_df)
