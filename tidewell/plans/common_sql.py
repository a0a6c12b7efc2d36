"""DuckDB SQL fragments shared by the reference queries.

The queries are written for clarity rather than scale: they build full grids and sort entire series.
"""

NOW = "TIMESTAMPTZ '2025-03-10 01:00:00+00'"
IS_RECENT = f"time > {NOW} - INTERVAL 2 HOURS"
IS_DUE_FOR_EXPORT = f"time BETWEEN {NOW} - INTERVAL 48 HOURS AND {NOW}"
FINITE_FILTER = "FILTER (WHERE isfinite(measure_double))"
VALUES = "measure_double, measure_bigint, measure_varchar, measure_boolean"

POINTS = (
    "(SELECT *, measure_double AS value FROM readings WHERE isfinite(measure_double))"
)
FACTORY_POINTS = f"(SELECT * FROM {POINTS} WHERE factory IS NOT NULL)"
STILL_WATER = f"(SELECT * FROM {FACTORY_POINTS} WHERE measure_name = 'still_water')"
RECENT_STILL_WATER = f"(SELECT * FROM {STILL_WATER} WHERE {IS_RECENT})"


def binned(seconds: int, time: str = "time") -> str:
    """Return SQL for the start of the epoch-aligned bin containing ``time``."""
    width = seconds * 1_000_000
    return f"make_timestamptz(epoch_us({time}) - (epoch_us({time}) % {width} + {width}) % {width})"


def utc_date(time: str = "time") -> str:
    """Return SQL for the UTC date, regardless of the connection's time zone."""
    return f"CAST(make_timestamp(epoch_us({time})) AS DATE)"


def seconds(start: str, end: str) -> str:
    """Return SQL for the number of seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def rounded(value: str, places: int = 2) -> str:
    """Return SQL that rounds half away from zero, with a tolerance of 1e-9."""
    return f"(sign({value}) * floor((abs({value}) + 1e-9) * 1e{places} + 0.5) / 1e{places} + 0)"


def percentile(rank: int, value: str = "value") -> str:
    """Return SQL for the exact nearest-rank percentile, which a sketch matches for groups of a few thousand values."""
    return f"list_sort(list({value}))[(count(*) * {rank} + 99) // 100]"


def as_double(text: str) -> str:
    """Return SQL that casts a decimal string to a double, or to null if it is invalid or not finite."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    number = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({number}) THEN {number} END"


def ticks(start: str, end: str, step_seconds: int) -> str:
    """Return SQL that generates one row per grid timestamp."""
    return f"make_timestamptz(unnest(generate_series(epoch_us({start}), epoch_us({end}), {step_seconds * 1_000_000})))"


def per_series_grid(step_seconds: int) -> str:
    """Return the ``grid`` CTE over ``observations(series, time, value)``, starting at each series' first timestamp."""
    return f"""grid AS (
        SELECT series, {ticks("min(time)", "max(time)", step_seconds)} AS time FROM observations GROUP BY series)"""


BIN_STATISTICS = f"""
    {rounded("avg(value)")} AS avg_still_water, {rounded(percentile(90))} AS p90_still_water,
    {rounded(percentile(95))} AS p95_still_water, {rounded(percentile(99))} AS p99_still_water"""

# As-of joins grid(series, time) to the previous and next observations(series, time, value) and interpolates.
RESAMPLED = f"""resampled AS (
    SELECT g.series, g.time, a.time AS before, b.time AS after, a.value AS carried,
           CASE WHEN a.time = g.time THEN a.value END AS observed,
           coalesce(observed, a.value + (b.value - a.value) * {seconds("a.time", "g.time")}
                                        / {seconds("a.time", "b.time")}) AS linear
    FROM grid g
    ASOF LEFT JOIN observations a ON a.series = g.series AND a.time <= g.time
    ASOF LEFT JOIN observations b ON b.series = g.series AND b.time >= g.time)"""

# Adds natural cubic spline interpolation to RESAMPLED, using forward elimination and back substitution.
SPLINED = f"""knots AS MATERIALIZED (
    SELECT series, time, row_number() OVER w AS i,
           {seconds("lag(time) OVER w", "time")} AS h0, {seconds("time", "lead(time) OVER w")} AS h1,
           value - lag(value) OVER w AS rise0, lead(value) OVER w - value AS rise1
    FROM observations WINDOW w AS (PARTITION BY series ORDER BY time)),
eliminated AS (
    SELECT series, time, i, 0::DOUBLE AS upper, 0::DOUBLE AS rhs, h1 IS NULL AS is_last FROM knots WHERE i = 1
    UNION ALL
    SELECT k.series, k.time, k.i, h1 / (2 * (h0 + h1) - h0 * e.upper),
           (6 * (rise1 / h1 - rise0 / h0) - h0 * e.rhs) / (2 * (h0 + h1) - h0 * e.upper), h1 IS NULL
    FROM eliminated e JOIN knots k ON k.series = e.series AND k.i = e.i + 1),
solved AS (
    SELECT series, time, i, 0::DOUBLE AS m FROM eliminated WHERE is_last
    UNION ALL
    SELECT e.series, e.time, e.i, e.rhs - e.upper * s.m
    FROM solved s JOIN eliminated e ON e.series = s.series AND e.i = s.i - 1),
splined AS (
    SELECT r.*, {seconds("before", "after")} AS h, {seconds("before", "r.time")} / h AS q,
           coalesce(observed, linear + q * (q - 1) * ((2 - q) * a.m + (1 + q) * b.m) * h * h / 6) AS spline
    FROM resampled r
    LEFT JOIN solved a ON a.series = r.series AND a.time = r.before
    LEFT JOIN solved b ON b.series = r.series AND b.time = r.after)"""

# Each factory's recent still water values, rounded and resampled every 10 seconds.
TEN_SECOND_POINTS = f"""observations AS (
    SELECT factory AS series, time, avg({rounded("value")}) AS value FROM {RECENT_STILL_WATER} GROUP BY ALL),
{per_series_grid(10)}, {RESAMPLED}"""
