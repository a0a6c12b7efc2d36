import math
import random
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, at, make_df, collect_tuples
from tidewell.functions import series, times, values
from tidewell.functions.numbers import round_half_away
from tidewell.functions.render import render_row
from tidewell.functions.times import DAY, EPOCH, HOUR, MINUTE, SECOND

SERIES_TYPE = "array<struct<time:timestamp,value:double>>"


def assert_function_results(spark, data_type, function, cases):
    input_df = make_df(spark, f"x {data_type}", [(value,) for value, _ in cases])
    assert_rows(
        input_df.select(function(F.col("x"))),
        [(expected,) for _, expected in cases],
        1e-15,
        ordered=True,
    )


def test_bin_time_is_start_inclusive_and_floors_before_epoch(spark):
    cases = [(at(0), at(0)), (at(14.999999), at(0)), (at(15), at(15)), (None, None)]
    cases.append((EPOCH - SECOND, EPOCH - 15 * SECOND))
    assert_function_results(
        spark, "timestamp", lambda x: times.bin_time(x, 15 * SECOND), cases
    )


def test_ceil_to_grid_aligns_to_origin(spark):
    cases = [(at(3), at(3)), (at(3.000001), at(13)), (at(-8), at(-7))]
    assert_function_results(
        spark,
        "timestamp",
        lambda x: times.ceil_to_grid(x, 10 * SECOND, times.timestamp_lit(at(3))),
        cases,
    )


def test_shift_by_day_adds_24_hours_across_dst_transition(spark):
    before_dst = datetime(2025, 3, 9, tzinfo=UTC)
    assert_function_results(
        spark,
        "timestamp",
        lambda x: times.shift(x, DAY),
        [(before_dst, before_dst + DAY)],
    )


def test_date_and_string_conversions_use_utc(spark):
    before_epoch = EPOCH - timedelta(microseconds=1)
    assert_function_results(
        spark,
        "timestamp",
        times.utc_date,
        [(at(0), date(2024, 1, 1)), (before_epoch, date(1969, 12, 31))],
    )
    dst_gap_time = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    cases = [
        (before_epoch, "1969-12-31 23:59:59.999999"),
        (dst_gap_time, "2025-03-09 02:30:00.000000"),
    ]
    assert_function_results(spark, "timestamp", times.utc_text, cases)


def test_ago_defaults_to_current_time(spark):
    [(timestamp,)] = collect_tuples(spark.range(1).select(times.ago(2 * HOUR)))
    assert abs(datetime.now(UTC) - 2 * HOUR - timestamp) < MINUTE


def test_bin_time_rejects_zero_width(spark):
    with pytest.raises(ValueError, match="positive"):
        times.bin_time("time", timedelta(0))


def test_rounds_half_away_from_zero(spark):
    cases = [
        (1.005, 1.01),
        (-1.005, -1.01),
        ((60.01 + 60.02) / 2, 60.02),
        (1.00499999, 1.0),
        (-0.001, 0.0),
    ]
    unchanged_cases = [
        (value, value) for value in (1e300, -1e17, math.inf, math.nan, None)
    ]
    assert_function_results(spark, "double", round_half_away, cases + unchanged_cases)


@pytest.mark.parametrize(
    ("parse", "accepted", "refused"),
    [
        (
            values.parse_double,
            {"1": 1, "+.5": 0.5, "5.": 5, "-2E3": -2000},
            ["1e999", "NaN", "1d", "1\n", ".", "٣"],
        ),
        (
            values.parse_bigint,
            {"+7": 7, "-007": -7, str(2**53 + 1): 2**53 + 1},
            [str(2**63), "1.0", "1e3", "7L"],
        ),
        (
            values.parse_boolean,
            {"TRUE": True, "fAlse": False},
            ["t", "1", "yes", "falſe"],
        ),
        (
            values.parse_epoch_millis,
            {"0": EPOCH, "1704067200001": at(0.001)},
            ["-1", "1" * 14, "1.5"],
        ),
        (
            values.parse_utc_time,
            {"2024-01-01 00:00:01.000002": at(1.000002)},
            ["2024", "2024-02-30 00:00:00", "now"],
        ),
    ],
)
def test_string_parsing_is_strict(spark, parse, accepted, refused):
    padded = [f" {text}" for text in accepted]
    assert_function_results(
        spark,
        "string",
        parse,
        [*accepted.items(), *[(text, None) for text in [*refused, *padded, "", None]]],
    )


def test_parse_double_rejects_long_invalid_input_quickly(spark):
    assert_function_results(
        spark, "string", values.parse_double, [("1" * 2_000_000 + "x", None)]
    )


def test_summarize_skips_invalid_points_and_preserves_tie_order(spark):
    points = [
        (at(9), 100.0),
        (at(9), 0.0),
        None,
        (None, 5.0),
        (at(1), math.nan),
        (at(2), -math.inf),
        (at(3), 50.0),
    ]
    empty_summary = (0, 0, 0, None, None, None)
    cases = [
        (points, (3, 1, 1, 1 / 3, 50.0, 48.0)),
        ([], empty_summary),
        (None, empty_summary),
    ]
    assert_function_results(
        spark, SERIES_TYPE, lambda x: series.summarize(x, 70, 0.2), cases
    )


def test_points_below_starts_warmup_at_earliest_point_even_if_value_is_null(spark):
    points = [
        (at(70), 1.0),
        (at(0), None),
        (at(60), 1.0),
        (at(61), 75.0),
        (at(62), -math.inf),
        (at(61), 74.0),
        None,
    ]
    cases = [(points, [(at(70), 1.0), (at(61), 74.0)]), ([None], []), (None, None)]
    assert_function_results(
        spark, SERIES_TYPE, lambda x: series.points_below(x, 75, MINUTE), cases
    )


@pytest.mark.parametrize(
    ("data_type", "value", "text"),
    [
        ("double", 1.5, "{a=1.5}"),
        ("double", None, "{a=NULL}"),
        ("array<int>", [1, None], "{a=[1, NULL]}"),
        ("array<array<string>>", [["x, y"], [], None], "{a=[[x, y], [], NULL]}"),
        ("struct<x:int,y:string>", (1, None), "{{x=1, y=NULL}}"),
        ("struct<x:int>", None, "{a=NULL}"),
        ("map<string,binary>", [("k", b"\x01")], "{a=[{key=k, value=01}]}"),
        (
            SERIES_TYPE,
            [(at(0), 1.5), None],
            "{[{time=2024-01-01 00:00:00.000000, value=1.5}, NULL]}",
        ),
    ],
)
def test_render_row_formats_values_by_data_type(spark, data_type, value, text):
    df = make_df(spark, f"a {data_type}", [(value,)])
    assert collect_tuples(df.select(render_row(df.schema))) == [(text,)]


def test_render_row_uses_shortest_double_representation(spark):
    rng = random.Random(1)
    numbers = [
        round(10 ** rng.uniform(-2.9, 6.9), rng.randrange(3, 18)) for _ in range(20_000)
    ]
    df = make_df(spark, "`a.b` double", [(number,) for number in numbers])
    assert collect_tuples(df.select(render_row(df.schema))) == [
        (f"{{a.b={number!r}}}",) for number in numbers
    ]
