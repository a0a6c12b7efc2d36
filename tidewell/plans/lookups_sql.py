"""DuckDB SQL equivalents of the lookup queries."""

from tidewell.plans.common_sql import (
    IS_DUE_FOR_EXPORT,
    IS_RECENT,
    NOW,
    POINTS,
    RECENT_STILL_WATER,
    seconds,
)

SCAN_TABLE = "SELECT * FROM readings"

LIMIT_ROWS = """
SELECT (row_number() OVER (ORDER BY time DESC, reading_id))::INT AS row_no, *
FROM readings ORDER BY row_no LIMIT 1000"""

FILTER_MEASURE_DIMENSION = f"""
SELECT reading_id, province, region, time, measure_double AS still_water
FROM readings WHERE measure_name = 'still_water' AND factory = 'plant-central' AND {IS_RECENT} ORDER BY time"""

DELIVERY_DELAYS = f"""
SELECT reading_id, factory AS source, time AS measured_at, {seconds("time", "arrived_at")} AS delay_seconds
FROM readings"""

VALUES_AS_DOUBLES = """
SELECT reading_id, measure_name,
       CASE WHEN measure_double IS NOT NULL THEN 'DOUBLE' WHEN measure_bigint IS NOT NULL THEN 'BIGINT'
            WHEN measure_varchar IS NOT NULL THEN 'VARCHAR' WHEN measure_boolean IS NOT NULL THEN 'BOOLEAN'
       END AS measure_type, measure_double AS value
FROM readings"""

RECENT_READINGS = f"SELECT * FROM readings WHERE {IS_RECENT}"

READINGS_DUE_FOR_EXPORT = f"SELECT * FROM readings WHERE {IS_DUE_FOR_EXPORT}"

HIGHEST_READINGS_FIRST = f"""
SELECT measure_name, reading_id, factory, time, value FROM {POINTS} ORDER BY measure_name, value DESC, reading_id"""

READINGS_WITH_TIME_BOUNDS = f"""
SELECT factory, time, value AS still_water, first_time, last_time
FROM {RECENT_STILL_WATER}
JOIN (SELECT factory, min(time) AS first_time, max(time) AS last_time FROM {RECENT_STILL_WATER} GROUP BY 1)
USING (factory)"""

READING_AGES = f"""
SELECT measure_name,
       CASE WHEN time > {NOW} THEN 'future' WHEN {IS_RECENT} THEN 'two_hours'
            WHEN time > {NOW} - INTERVAL 48 HOURS THEN 'two_days' ELSE 'older' END AS age, count(*) AS row_count
FROM readings GROUP BY 1, 2"""
