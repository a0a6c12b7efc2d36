"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.helpers import get_physical_plan
from tidewell.plans import (
    fleet,
    lookups,
    resampling,
    series,
    standard,
    timelines,
    upkeep,
)

RAW_POINT_QUERIES = [
    standard.resampled_average,
    standard.threshold_fraction,
    resampling.power_by_spline,
    timelines.time_weighted_average,
    timelines.counter_increase,
    timelines.status_durations,
]


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(standard.binned_average(spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: (.*)", plan)[1]
    assert (
        "EqualTo(measure_name,still_water)" in pushed_filters
        and "GreaterThan(time," in pushed_filters
    )
    assert (
        "ReadSchema: struct<factory:string,measure_name:string,time:timestamp,measure_double:double>"
        in plan
    )


@pytest.mark.parametrize(
    "query",
    [
        *RAW_POINT_QUERIES,
        standard.above_fleet_average,
        standard.gapfill_spline,
        timelines.output_by_status,
    ],
)
def test_queries_avoid_python_udfs_cross_joins_and_broadcast_hints(
    spark, sample_dir, query
):
    df = query(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(df)
    )
    assert "broadcast" not in df._jdf.queryExecution().analyzed().toString()


@pytest.mark.parametrize(
    "query",
    [*RAW_POINT_QUERIES, fleet.above_fleet_per_bin, fleet.top_factories_per_region],
)
def test_plans_with_two_branches_scan_table_once(spark, sample_dir, query):
    assert get_final_plan(query(spark, sample_dir)).count("FileScan") == 1


@pytest.mark.parametrize("query", [*RAW_POINT_QUERIES, timelines.output_by_status])
def test_raw_point_windows_are_not_partitioned_by_factory_alone(
    spark, sample_dir, query
):
    assert not re.search(
        r"windowspecdefinition\(factory#\d+, time#",
        get_physical_plan(query(spark, sample_dir)),
    )


def test_partial_deduplication_runs_before_shuffle(spark, sample_dir):
    assert re.search(
        r"row_number\(\), 1, Partial",
        get_physical_plan(upkeep.upsert_version_history(spark, sample_dir)),
    )


def test_stored_series_are_resampled_with_one_shuffle(spark, sample_dir):
    assert (
        get_final_plan(series.series_interpolate(spark, sample_dir)).count("Exchange")
        == 1
    )


def test_limit_rows_avoids_global_sort(spark, sample_dir):
    plan = get_physical_plan(lookups.limit_rows(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
