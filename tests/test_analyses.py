"""Tests for the standard analyses, using a series small enough to verify by hand."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, at, collect_dicts, make_df, collect_tuples
from tidewell import analyses
from tidewell.jobs.analyze import run_analyses
from tidewell.operators.interpolate import Method
from tidewell.plans import loading, lookups, standard
from tidewell.sources.table import Table

FLEET_SCOPE = analyses.Scope(now=at(3600))
FACTORY_A_SCOPE = replace(FLEET_SCOPE, factory="A")


@pytest.fixture(scope="module")
def readings(spark):
    rows = [
        ("A", "still_water", 90, 60.0),
        ("A", "still_water", 0, 60.0),
        ("A", "still_water", 30, 90.0),
        ("B", "still_water", 0, 20.0),
        ("A", "flow.rate", 30, 999.0),
        ("A", "still_water", -3600, 999.0),
    ]
    return make_df(
        spark,
        "readings",
        [(0, "p", "r", *series, at(second), value) for *series, second, value in rows],
    )


def test_bins_are_sorted_by_time_ascending(readings):
    means = [(0, 60), (30, 90), (90, 60)]
    expected = [("p", "r", "A", at(second), *[mean] * 4) for second, mean in means]
    assert_rows(
        analyses.binned_percentiles(readings, FACTORY_A_SCOPE), expected, ordered=True
    )
    expected = [(at(second), mean, "A") for second, mean in means]
    assert_rows(
        analyses.binned_average(readings, FACTORY_A_SCOPE), expected, ordered=True
    )


def test_fleet_mean_ignores_factory_filter(readings):
    for scope in (FLEET_SCOPE, FACTORY_A_SCOPE):
        assert_rows(
            analyses.above_fleet_average(readings, scope), [("p", "r", "A", 70, 57.5)]
        )


@pytest.mark.parametrize(
    ("method", "values"),
    [
        (Method.LINEAR, [60, 75, 90, 82.5, 75, 67.5, 60]),
        (Method.LOCF, [60, 60, 90, 90, 90, 90, 60]),
        (Method.CONSTANT, [60, 10, 90, 10, 10, 10, 60]),
        (Method.SPLINE, [60, 77.81, 90, 92.34, 86.25, 74.53, 60]),
    ],
)
def test_gap_filling(readings, method, values):
    expected = [("A", at(15 * step), value) for step, value in enumerate(values)]
    assert_rows(
        analyses.gapfill(readings, FLEET_SCOPE, method), [*expected, ("B", at(0), 20)]
    )


def test_resampled_aggregates(readings):
    assert_rows(
        analyses.resampled_average(readings, FLEET_SCOPE),
        [("A", 6810 / 91), ("B", 20)],
        ordered=True,
    )
    assert_rows(analyses.resampled_count(readings, FLEET_SCOPE), [("A", 10), ("B", 1)])
    assert_rows(
        analyses.resampled_count(readings, FLEET_SCOPE, where=F.col("value") == 60),
        [("A", 2), ("B", 0)],
    )
    assert_rows(
        analyses.resampled_mean(readings, FLEET_SCOPE), [("A", 73.5), ("B", 20)]
    )


def test_threshold_and_warmup_bounds_are_exclusive(readings):
    above = [(at(20), 80), (at(30), 90), (at(40), 85), (at(50), 80), (at(60), 75)]
    assert_rows(
        analyses.threshold_fraction(readings, FLEET_SCOPE),
        [("A", above, 5, 0.5), ("B", [], 0, 0)],
    )
    below = [(at(70), 70), (at(80), 65), (at(90), 60)]
    assert_rows(
        analyses.below_threshold_after_warmup(readings, FLEET_SCOPE),
        [("A", below), ("B", [])],
    )


def test_any_measure_can_be_analysed(readings, tmp_path):
    summary_df = run_analyses(
        readings, replace(FLEET_SCOPE, measure="flow.rate"), str(tmp_path)
    )
    assert [
        row["row_count"] for row in collect_dicts(summary_df.orderBy("query_no"))
    ] == [1, 0, *[1] * 10]
    saved_df = Table(readings.sparkSession, tmp_path / "resampled_mean").read()
    assert collect_dicts(saved_df) == [{"factory": "A", "avg_flow.rate": 999.0}]


def test_empty_input_returns_empty_results_for_all_analyses(readings, tmp_path):
    summary_df = run_analyses(
        readings, replace(FLEET_SCOPE, measure="absent"), str(tmp_path)
    )
    assert_rows(summary_df.select("row_count", "error"), [(0, None)] * 12)


def test_failed_analysis_is_reported_without_stopping_others(
    readings, tmp_path, monkeypatch
):
    def fail(df, scope):
        return df.select(F.raise_error("no luck").cast("int"))

    monkeypatch.setitem(analyses.ANALYSES, "binned_average", fail)
    failed, succeeded = collect_dicts(
        run_analyses(
            readings, FLEET_SCOPE, str(tmp_path), ["binned_average", "resampled_count"]
        )
    )
    assert failed["row_count"] is None and "no luck" in failed["error"]
    assert succeeded == {
        "query_no": 11,
        "analysis": "resampled_count",
        "row_count": 2,
        "error": None,
    }


@pytest.mark.parametrize(
    ("query", "column", "descending"),
    [
        (standard.binned_percentiles, "binned_timestamp", False),
        (standard.binned_average, "binned_timestamp", False),
        (standard.above_fleet_average, "avg_still_water", True),
        (standard.resampled_average, "avg_still_water", True),
        (loading.create_load_report, "binned_timestamp", False),
        (lookups.filter_measure_dimension, "time", False),
        (lookups.limit_rows, "row_no", False),
    ],
)
def test_sorted_results(spark, sample_dir, query, column, descending):
    values = collect_tuples(query(spark, sample_dir).toArrow().select([column]))
    assert len(values) > 1 and values == sorted(values, reverse=descending)


def test_readings_are_sorted_by_value_descending_within_each_measure(spark, sample_dir):
    rows = collect_dicts(lookups.highest_readings_first(spark, sample_dir))
    sort_keys = [
        (row["measure_name"], -row["value"], row["reading_id"]) for row in rows
    ]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)
