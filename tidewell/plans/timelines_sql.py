"""DuckDB SQL equivalents of the per-factory time series queries."""

from tidewell.plans.common_sql import (
    FACTORY_POINTS,
    IS_RECENT,
    RECENT_STILL_WATER,
    RESAMPLED,
    STILL_WATER,
    TEN_SECOND_POINTS,
    binned,
    seconds,
    ticks,
    utc_date,
)

_MEASURES = ["still_water", "sparkling_water", "power_kw"]
_MEASURE_COLUMNS = ", ".join(
    f"max(linear) FILTER (WHERE series[2] = '{name}') AS {name}" for name in _MEASURES
)

ALIGN_MEASURES_ON_GRID = f"""
WITH taken AS (SELECT * FROM {FACTORY_POINTS} WHERE measure_name IN {_MEASURES} AND {IS_RECENT}),
observations AS (SELECT [factory, measure_name] AS series, time, avg(value) AS value FROM taken GROUP BY ALL),
times AS (
    SELECT factory, min(time) AS start, {ticks(binned(30, "min(time)"), "max(time)", 30)} AS tick
    FROM taken GROUP BY 1),
grid AS (SELECT [factory, unnest({_MEASURES})] AS series, tick AS time FROM times WHERE tick >= start),
{RESAMPLED}
SELECT series[1] AS factory, time, {_MEASURE_COLUMNS} FROM resampled GROUP BY 1, 2"""

REPORTING_GAPS = f"""
WITH occupied AS (SELECT DISTINCT factory, {binned(30)} AS bin FROM {STILL_WATER}),
gaps AS (
    SELECT factory, bin + INTERVAL 30 SECONDS AS gap_start,
           lead(bin) OVER (PARTITION BY factory ORDER BY bin) AS gap_end
    FROM occupied)
SELECT *, ({seconds("gap_start", "gap_end")} / 30)::BIGINT AS missing_bins,
       (SELECT count(*) FROM readings r WHERE r.factory = gaps.factory AND time >= gap_start AND time < gap_end)
           AS other_rows
FROM gaps WHERE missing_bins >= 4"""

THRESHOLD_EPISODES = f"""
WITH {TEN_SECOND_POINTS},
marked AS (
    SELECT *, count(*) FILTER (WHERE linear - 70 <= 1e-9) OVER (PARTITION BY series ORDER BY time) AS breaks,
           time = max(time) OVER (PARTITION BY series) AS is_last
    FROM resampled)
SELECT series AS factory, min(time) AS start_time, max(time) AS end_time, count(*) AS point_count,
       max(linear) AS peak_value, bool_or(is_last) AS ongoing
FROM marked WHERE linear - 70 > 1e-9 GROUP BY series, breaks"""

TIME_WEIGHTED_AVERAGE = f"""
WITH lines AS (
    SELECT *, lead(time) OVER w AS until, (lead(value) OVER w - value) / {seconds("time", "lead(time) OVER w")} AS slope
    FROM (SELECT factory, time, avg(value) AS value FROM {RECENT_STILL_WATER} GROUP BY ALL)
    WINDOW w AS (PARTITION BY factory ORDER BY time)),
pieces AS (
    SELECT *, {seconds("time", "greatest(time, bin)")} AS a,
           {seconds("time", "least(until, bin + INTERVAL 15 MINUTES)")} AS b
    FROM (SELECT *, {ticks(binned(900), "until", 900)} AS bin FROM lines))
SELECT factory, bin AS binned_timestamp, sum(b - a) AS covered_seconds,
       sum((b - a) * (value + slope * a + value + slope * b) / 2) / sum(b - a) AS weighted_avg
FROM pieces WHERE b > a GROUP BY 1, 2"""

GAPFILL_METHOD_ERRORS = f"""
WITH cases AS (
    SELECT *, lag(time) OVER w AS t0, lag(value) OVER w AS v0, lead(time) OVER w AS t1, lead(value) OVER w AS v1
    FROM (SELECT factory, {binned(30)} AS time, avg(value) AS value FROM {RECENT_STILL_WATER} GROUP BY 1, 2)
    WINDOW w AS (PARTITION BY factory ORDER BY time) QUALIFY t0 IS NOT NULL AND t1 IS NOT NULL),
estimates AS (
    SELECT factory, value, unnest(['linear', 'locf', 'constant']) AS method,
           unnest([v0 + (v1 - v0) * {seconds("t0", "time")} / {seconds("t0", "t1")}, v0, 10]) AS estimate
    FROM cases)
SELECT factory, method, count(*) AS case_count,
       avg(abs(estimate - value)) AS mean_abs_error, max(abs(estimate - value)) AS max_abs_error
FROM estimates GROUP BY 1, 2"""

MOVING_WINDOW_OUTLIERS = f"""
SELECT reading_id, factory, measure_name, time, measure_double,
       count(*) OVER baseline AS baseline_count, avg(value) OVER baseline AS baseline_avg
FROM (SELECT DISTINCT ON (reading_id) * FROM {FACTORY_POINTS})
WINDOW baseline AS (PARTITION BY factory, measure_name ORDER BY epoch_us(time)
                    RANGE BETWEEN 600000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 10 AND abs(value - baseline_avg) > greatest(1, 4 * stddev_pop(value) OVER baseline)"""

_STATUS_REPORTS = """(
    SELECT factory, time, arg_max(measure_varchar, reading_id) AS status FROM readings
    WHERE measure_name = 'line_status' AND factory IS NOT NULL AND measure_varchar IS NOT NULL GROUP BY 1, 2)"""

OUTPUT_BY_STATUS = f"""
SELECT w.factory, CASE WHEN w.time <= r.time + INTERVAL 10 MINUTES THEN r.status END AS status,
       count(*) AS value_count, avg(value) AS avg_still_water, count(*) FILTER (WHERE value = 0) AS zero_count
FROM {STILL_WATER} w ASOF LEFT JOIN {_STATUS_REPORTS} r ON r.factory = w.factory AND r.time <= w.time GROUP BY 1, 2"""

STATUS_DURATIONS = f"""
WITH holds AS (
    SELECT *, least(lead(time) OVER (PARTITION BY factory ORDER BY time), time + INTERVAL 10 MINUTES) AS until,
           {binned(86400)} + INTERVAL 24 HOURS AS midnight
    FROM {_STATUS_REPORTS}),
stretches AS (
    SELECT factory, status, time AS since, least(until, midnight) AS until FROM holds
    UNION ALL
    SELECT factory, status, midnight, until FROM holds WHERE until > midnight)
SELECT factory, {utc_date("since")} AS status_date, status, sum({seconds("since", "until")}) AS held_seconds
FROM stretches GROUP BY 1, 2, 3"""

COUNTER_INCREASE = f"""
WITH steps AS (
    SELECT factory, time, max(measure_bigint) AS total,
           lag(max(measure_bigint)) OVER (PARTITION BY factory ORDER BY time) AS before
    FROM readings WHERE measure_name = 'bottles_total' AND factory IS NOT NULL AND measure_bigint >= 0 GROUP BY 1, 2)
SELECT factory, {binned(3600)} AS hour_start, count(*) AS step_count,
       count(*) FILTER (WHERE total < before) AS reset_count,
       sum(total - if(total < before, 0, before))::BIGINT AS bottles
FROM steps WHERE before IS NOT NULL GROUP BY 1, 2"""
