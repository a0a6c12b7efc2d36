"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from tidewell.plans.common_sql import (
    BIN_STATISTICS,
    FINITE_FILTER,
    STILL_WATER,
    VALUES,
    binned,
    rounded,
    ticks,
    utc_date,
)
from tidewell.plans.loading_sql import MEASURE_LINES
from tidewell.plans.upkeep_sql import RECORD_KEY, PRECEDENCE_ORDER, WRITE_RECORDS_UPSERT

STREAM_INGEST_CSV = f"""
SELECT file_id, measure_name, measure_type, count(*) AS record_count,
       min(time) AS first_time, max(time) AS last_time, avg(measure_double) AS avg_double
FROM {MEASURE_LINES} WHERE reason IS NULL GROUP BY 1, 2, 3"""

STREAM_UPSERT = f"""
SELECT {RECORD_KEY}, coalesce(version, 1) AS version, measure_double, correction_id
FROM corrections WHERE isfinite(measure_double)
QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY coalesce(version, 1) DESC, sent_at, correction_id) = 1"""

STREAM_WRITE_REQUESTS = WRITE_RECORDS_UPSERT

STREAM_EXPORT = f"""
SELECT {utc_date()} AS event_date, measure_name, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
       avg(measure_double) {FINITE_FILTER} AS avg_double, coalesce(sum(length(measure_varchar)), 0)::BIGINT AS text_length
FROM (SELECT DISTINCT ON (reading_id) * FROM readings) GROUP BY 1, 2"""

STREAM_LATEST_READING = f"""
SELECT factory, measure_name, reading_id, time, {VALUES} FROM readings
QUALIFY row_number() OVER (PARTITION BY factory, measure_name ORDER BY time DESC, {PRECEDENCE_ORDER}) = 1"""

STREAM_BINNED_AVERAGE = f"""
SELECT factory, {binned(30)} AS binned_timestamp, count(*) AS value_count, {rounded("avg(value)")} AS avg_still_water
FROM (SELECT DISTINCT ON (reading_id) * FROM {STILL_WATER})
WHERE arrived_at <= time + INTERVAL 10 MINUTES GROUP BY 1, 2"""

STREAM_BINNED_PERCENTILES = f"""
SELECT province, region, factory, {binned(15)} AS binned_timestamp, {BIN_STATISTICS}, count(*) AS value_count
FROM {STILL_WATER} GROUP BY 1, 2, 3, 4"""

STREAM_ABOVE_FLEET_AVERAGE = f"""
WITH windowed AS (SELECT *, {binned(1800)} - to_minutes(unnest([0, 30, 60, 90])) AS window_start FROM {STILL_WATER}),
fleets AS (SELECT window_start, avg(value) AS fleet_avg_still_water FROM windowed GROUP BY 1)
SELECT window_start, factory, avg(value) AS avg_still_water, fleet_avg_still_water
FROM windowed JOIN fleets USING (window_start) GROUP BY 1, 2, 4 HAVING avg(value) > 1.1 * fleet_avg_still_water"""

STREAM_GAPFILL_LOCF = f"""
WITH instants AS (SELECT factory, time AS seen, avg(value) AS value FROM {STILL_WATER} GROUP BY ALL),
reach AS (SELECT *, {ticks(binned(15, "seen"), "seen + INTERVAL 2 MINUTES", 15)} AS time FROM instants)
SELECT factory, time, arg_max(value, seen) AS still_water, max(seen) AS observed_at
FROM reach WHERE time >= seen GROUP BY 1, 2"""

STREAM_THRESHOLD_ALERTS = f"""
WITH bins AS (
    SELECT factory, {binned(30)} AS binned_timestamp, {rounded("avg(value)")} AS mean FROM {STILL_WATER} GROUP BY 1, 2)
SELECT factory, binned_timestamp, if(mean > 70, 'raised', 'cleared') AS alert, mean AS avg_still_water FROM bins
QUALIFY (mean > 70) <> lag(mean > 70, 1, false) OVER (PARTITION BY factory ORDER BY binned_timestamp)"""

STREAM_REPORTING_SESSIONS = """
WITH marked AS (
    SELECT factory, time, time > lag(time) OVER (PARTITION BY factory ORDER BY time) + INTERVAL 5 MINUTES AS opens
    FROM readings WHERE factory IS NOT NULL)
SELECT factory, min(time) AS session_start, max(time) AS session_end, count(*) AS row_count
FROM (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY factory ORDER BY time) AS session FROM marked)
GROUP BY factory, session"""
