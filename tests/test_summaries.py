"""Tests for the summary and fleet queries on a small dataset with hand-computed expected results."""

import pyarrow.parquet as pq
import pytest

from tests.helpers import make_arrow_table, assert_rows
from tidewell.functions.times import DAY, HOUR, MINUTE, SECOND
from tidewell.plans import fleet, series, summaries
from tidewell.plans.common import NOW

T = NOW - HOUR
OLD = T - DAY
STILL = "still_water"
SPARKLING = "sparkling_water"
POWER = "power_kw"

READINGS = [
    ("A", STILL, T, 70.0),
    ("A", STILL, T + 2 * MINUTE, 90.0),
    ("A", SPARKLING, T, 20.0),
    ("A", POWER, T, 50.0),
    ("B", STILL, T, 0.0),
    ("B", SPARKLING, T, 0.0),
    ("B", POWER, T, 5.0),
    ("B", STILL, OLD, 40.0),
    ("C", POWER, T, 1.005),
]

EXPECTED = {
    summaries.fleet_mean: [(3, 160 / 3)],
    summaries.below_fleet_average: [("B", 20.0, 50.0)],
    summaries.regional_peak_capacity: [("r", 2, 120.0)],
    summaries.sources_per_region: [("r", 1, 3)],
    summaries.factory_time_bounds: [("A", T, T + 2 * MINUTE), ("B", T, T)],
    summaries.warmup_ends: [("A", T + MINUTE, True), ("B", T + MINUTE, False)],
    summaries.expected_poll_times: [
        ("A", T),
        ("A", T + MINUTE),
        ("A", T + 2 * MINUTE),
        ("B", T),
    ],
    summaries.delay_percentiles: [
        ("A", 4, 3.0, 3.0, 3.0),
        ("B", 4, 7.0, 7.0, 7.0),
        ("C", 1, 8.0, 8.0, 8.0),
    ],
    summaries.reading_rate: [(OLD, 1), (T, 7), (T + 2 * MINUTE, 1)],
    summaries.display_values: [
        *((n, row[3], row[3]) for n, row in enumerate(READINGS[:8])),
        (8, 1.01, 1.005),
    ],
    summaries.output_bands: [
        ("A", "inside", 1, None),
        ("A", "over", 1, 15.0),
        ("B", "under", 2, None),
    ],
    summaries.high_reading_counts: [("A", (1, 2), 0.5), ("B", (0, 2), 0.0)],
    summaries.water_per_kilowatt: [
        ("A", T, 2.0, 80.0, False),
        ("B", T, 0.0, None, True),
        ("B", OLD, None, None, None),
        ("C", T, None, None, None),
    ],
    fleet.fleet_summary: [
        (STILL, 4, 2, 4, 0, 0, 0, 50.0),
        (SPARKLING, 2, 2, 2, 0, 0, 0, 10.0),
        (POWER, 3, 3, 3, 0, 0, 0, 56.005 / 3),
    ],
    fleet.fleet_total_on_grid: [
        *(("r", OLD + minute * MINUTE, 1, 40.0) for minute in range(6)),
        *(
            (
                "r",
                T + minute * MINUTE,
                2 if minute < 6 else 1,
                70.0 if minute < 2 else 90.0,
            )
            for minute in range(8)
        ),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, spark):
    data_dir = tmp_path_factory.mktemp("by_hand")
    rows = [
        (n, "p", "r", *row, None, None, None, 1, row[2] + n * SECOND)
        for n, row in enumerate(READINGS)
    ]
    pq.write_table(make_arrow_table("readings", rows), data_dir / "readings.parquet")
    points = [
        (T - HOUR, None),
        (T + 15 * SECOND, 25.0),
        (T, 0.0),
        (T + 15 * SECOND, 35.0),
        (NOW, float("nan")),
    ]
    blocks = [
        {"block_id": n, "points": block_points}
        for n, block_points in enumerate([points, [(T, 7.0), (None, 1.0)], points[:1]])
    ]
    pq.write_table(
        make_arrow_table("series_blocks", blocks), data_dir / "series_blocks.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_values(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_means_and_time_bounds_for_single_factory(spark, folder):
    means_df = (
        summaries.location_means(spark, folder)
        .filter("factory = 'B'")
        .select("measure_name", "avg_value")
    )
    assert_rows(means_df, [(STILL, 20.0), (SPARKLING, 0.0), (POWER, 5.0)])
    bounds_df = fleet.series_time_bounds(spark, folder).filter(
        f"factory = 'B' AND measure_name = '{STILL}'"
    )
    assert_rows(bounds_df, [("B", STILL, 2, OLD, T, False)])


def test_top_factories_are_compared_with_average_of_all_readings_in_region(
    spark, folder
):
    top_factories_df = fleet.top_factories_per_region(spark, folder)
    expected = [(T, "A", 80.0, 160 / 3), (T, "B", 0.0, 160 / 3), (OLD, "B", 40.0, 40.0)]
    assert_rows(
        top_factories_df.select(
            "hour_start", "factory", "avg_still_water", "region_avg_still_water"
        ),
        expected,
        1e-3,
    )


def test_sparklines_span_valid_points_without_gaps(spark, folder):
    interpolated_points = [(T + step * SECOND, 2.0 * step) for step in range(16)]
    assert_rows(
        series.series_sparklines(spark, folder),
        [(0, interpolated_points), (1, [(T, 7.0)] * 16), (2, None)],
    )
