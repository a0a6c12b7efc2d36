"""Tests that compare order-dependent operators with brute-force reference implementations."""

import random

import pytest

from tests.helpers import assert_rows, at, make_df, get_physical_plan
from tidewell.functions.times import SECOND
from tidewell.operators.ordering import as_of_join, with_preceding_min, with_end_time

KEY = ["factory"]


@pytest.mark.parametrize("longest", [40, 420])
def test_end_time_is_next_timestamp_capped_at_max_duration(spark, longest):
    times = sorted(random.Random(8).sample(range(-3000, 3000, 20), 40))
    df = make_df(
        spark, "factory string, time timestamp", [(None, at(time)) for time in times]
    )
    end_times = [
        min(time + longest, next_time)
        for time, next_time in zip(times, [*times[1:], 10**6])
    ]
    expected = [
        (None, at(time), at(end_time)) for time, end_time in zip(times, end_times)
    ]
    assert_rows(with_end_time(df, KEY, longest * SECOND), expected)


@pytest.mark.parametrize("task_rows", [7, 1000])
def test_preceding_min_is_independent_of_partition_size(spark, task_rows):
    rng = random.Random(6)
    seeds = [(None, 0), (None, 5), ("seeded", -9000), ("idle", 1)]
    rows = [
        (
            rng.choice([None, None, "seeded", "new"]),
            at(second),
            row_id,
            rng.randrange(99) - second * 5 - row_id,
        )
        for row_id, second in zip(
            rng.sample(range(-200, 200), 400), rng.choices([0, 1, 59, 60, 200], k=400)
        )
    ]

    def get_preceding_min(key, *sort_key):
        preceding_values = [
            row[3] for row in rows if row[0] == key and row[1:3] < sort_key
        ]
        return min(
            preceding_values + [value for seed_key, value in seeds if seed_key == key],
            default=None,
        )

    input_df = make_df(
        spark, "factory string, sent_at timestamp, id bigint, value int", rows
    )
    seeds_df = make_df(spark, "factory string, value int", seeds)
    actual_df = with_preceding_min(
        input_df, seeds_df, KEY, ["sent_at", "id"], "value", "least", task_rows
    )
    assert_rows(actual_df, [(*row, get_preceding_min(*row[:3])) for row in rows])
    assert "_burst" in get_physical_plan(actual_df)


def test_hot_and_cold_keys_join_seeds_with_different_key_type(spark):
    row_counts = {1: 9, 2: 3, None: 2}
    rows = [
        (key, at(40 * n), n, -n)
        for key, count in row_counts.items()
        for n in range(count)
    ]
    input_df = make_df(
        spark, "factory int, sent_at timestamp, id bigint, value int", rows
    )
    seeds_df = make_df(
        spark, "factory bigint, value int", [(key, -1) for key in row_counts]
    )
    actual_df = with_preceding_min(
        input_df, seeds_df, KEY, ["sent_at", "id"], "value", "least", task_rows=3
    )
    assert_rows(actual_df, [(*row, min(-1, 1 - row[2])) for row in rows])


def test_as_of_join_matches_latest_report_within_tolerance(spark):
    rng = random.Random(5)
    reports = {
        (key, rng.randrange(120) * 30): rng.choice("abc")
        for key in (None, "x")
        for _ in range(9)
    }
    probes = [
        (key, second) for key in (None, "x", "y") for second in range(0, 4000, 15)
    ]

    def get_latest_status(key, second):
        candidate_times = [
            time
            for report_key, time in reports
            if report_key == key and second - 420 <= time <= second
        ]
        return reports[key, max(candidate_times)] if candidate_times else None

    joined_df = as_of_join(
        make_df(
            spark,
            "factory string, time timestamp",
            [(key, at(second)) for key, second in probes],
        ),
        make_df(
            spark,
            "factory string, time timestamp, status string",
            [(k, at(t), s) for (k, t), s in reports.items()],
        ),
        KEY,
        420 * SECOND,
    )
    assert_rows(
        joined_df,
        [(key, at(second), get_latest_status(key, second)) for key, second in probes],
    )
