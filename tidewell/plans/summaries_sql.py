"""DuckDB SQL equivalents of the summary queries."""

from tidewell.plans.common_sql import (
    FACTORY_POINTS,
    IS_RECENT,
    POINTS,
    RECENT_STILL_WATER,
    STILL_WATER,
    as_double,
    binned,
    rounded,
    ticks,
)

LOCATION_MEANS = f"SELECT province, region, factory, measure_name, avg(value) AS avg_value FROM {POINTS} GROUP BY ALL"

FLEET_MEAN = f"""
SELECT count(*) AS value_count, avg(value) AS fleet_avg_still_water
FROM {POINTS} WHERE measure_name = 'still_water' AND {IS_RECENT}"""

BELOW_FLEET_AVERAGE = f"""
SELECT factory, avg(value) AS avg_still_water, (SELECT avg(value) FROM {STILL_WATER}) AS fleet_avg_still_water
FROM {STILL_WATER} GROUP BY 1 HAVING avg(value) < 0.9 * (SELECT avg(value) FROM {STILL_WATER})"""

REGIONAL_PEAK_CAPACITY = f"""
WITH hourly AS (SELECT region, factory, {binned(3600)} AS hour, avg(value) AS mean FROM {STILL_WATER} GROUP BY 1, 2, 3),
best_hours AS (SELECT region, factory, max(mean) AS best FROM hourly GROUP BY 1, 2)
SELECT region, count(*) AS factory_count, sum(best) AS peak_capacity FROM best_hours GROUP BY 1"""

SOURCES_PER_REGION = """
SELECT region, count(DISTINCT province) AS province_count, count(DISTINCT factory) AS factory_count
FROM readings GROUP BY 1"""

FACTORY_TIME_BOUNDS = f"""
SELECT factory, min(time) AS first_time, max(time) AS last_time FROM {RECENT_STILL_WATER} GROUP BY 1"""

WARMUP_ENDS = f"""
SELECT factory, first_time + INTERVAL 1 MINUTE AS warmup_end, last_time > warmup_end AS warmed_up
FROM ({FACTORY_TIME_BOUNDS})"""

EXPECTED_POLL_TIMES = f"SELECT factory, {ticks('first_time', 'last_time', 60)} AS time FROM ({FACTORY_TIME_BOUNDS})"

READING_RATE = f"SELECT {binned(15)} AS binned_timestamp, count(*) AS row_count FROM readings GROUP BY 1"

DISPLAY_VALUES = f"""
SELECT reading_id, {rounded("value", 2)} AS two_places, {rounded("value", 4)} AS four_places FROM {POINTS}"""

WATER_PER_KILOWATT = f"""
SELECT factory, hour_start, (still + sparkling) / nullif(power, 0) AS water_per_kw,
       still * 100 / nullif(still + sparkling, 0) AS still_percent, power > 0 AND still + sparkling < 1 AS idling
FROM (SELECT factory, {binned(3600)} AS hour_start,
             avg(value) FILTER (WHERE measure_name = 'still_water') AS still,
             avg(value) FILTER (WHERE measure_name = 'sparkling_water') AS sparkling,
             avg(value) FILTER (WHERE measure_name = 'power_kw') AS power
      FROM {FACTORY_POINTS} WHERE measure_name IN ('still_water', 'sparkling_water', 'power_kw') GROUP BY 1, 2)"""

OUTPUT_BANDS = f"""
SELECT factory, if(value < 70, 'under', if(value > 75, 'over', 'inside')) AS band, count(*) AS value_count,
       avg(if(value > 75, value - 75, NULL)) AS avg_excess
FROM {STILL_WATER} GROUP BY 1, 2"""

NUMERIC_VALUES = f"""
SELECT reading_id, measure_name,
       coalesce(measure_double, measure_bigint::DOUBLE, measure_boolean::DOUBLE,
                {as_double("measure_varchar")}) AS value
FROM readings"""

HIGH_READING_COUNTS = f"""
SELECT factory, {{'high': count(*) FILTER (WHERE value > 70), 'total': count(*)}} AS counts,
       avg((value > 70)::INT) AS high_fraction
FROM {STILL_WATER} GROUP BY 1"""
