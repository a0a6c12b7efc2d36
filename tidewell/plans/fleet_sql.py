"""DuckDB reference SQL for the fleet reports."""

from tidewell.plans.common_sql import (
    FINITE_FILTER,
    NOW,
    POINTS,
    STILL_WATER,
    binned,
    ticks,
)

FLEET_SUMMARY = f"""
SELECT measure_name, count(*) AS row_count, count(DISTINCT factory) AS factory_count,
       count(measure_double) AS double_count, count(measure_bigint) AS bigint_count,
       count(measure_varchar) AS varchar_count, count(measure_boolean) AS boolean_count,
       avg(measure_double) {FINITE_FILTER} AS fleet_avg
FROM readings GROUP BY 1"""

SERIES_TIME_BOUNDS = f"""
SELECT factory, measure_name, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
       max(time) <= {NOW} - INTERVAL 2 HOURS AS silent
FROM readings GROUP BY 1, 2"""

FLEET_TOTAL_ON_GRID = f"""
WITH instants AS (SELECT region, factory, time, avg(value) AS value FROM {STILL_WATER} GROUP BY ALL),
reach AS (SELECT *, {ticks(binned(60), "time + INTERVAL 5 MINUTES", 60)} AS tick FROM instants),
latest AS (SELECT region, factory, tick, arg_max(value, time) AS value FROM reach WHERE tick >= time GROUP BY ALL)
SELECT region, tick AS time, count(*) AS factory_count, sum(value) AS total_still_water FROM latest GROUP BY 1, 2"""

ABOVE_FLEET_PER_BIN = f"""
WITH taken AS (SELECT *, epoch_us({binned(300)}) // 300000000 AS bin FROM {STILL_WATER}),
compared AS (
    SELECT factory, bin, avg(value) > 1.1 * any_value(fleet) AS above
    FROM taken JOIN (SELECT bin, avg(value) AS fleet FROM taken GROUP BY bin) USING (bin) GROUP BY 1, 2),
runs AS (SELECT *, bin - row_number() OVER (PARTITION BY factory, above ORDER BY bin) AS run FROM compared)
SELECT factory, count(*) AS bins_reported, count(*) FILTER (WHERE above) AS bins_above,
       max(if(above, length, 0)) AS longest_run
FROM (SELECT *, count(*) OVER (PARTITION BY factory, above, run) AS length FROM runs) GROUP BY 1"""

TOP_FACTORIES_PER_REGION = f"""
WITH taken AS (
    SELECT *, avg(value) OVER (PARTITION BY region, hour_start) AS region_avg
    FROM (SELECT *, {binned(3600)} AS hour_start FROM {STILL_WATER}))
SELECT region, hour_start,
       (row_number() OVER (PARTITION BY region, hour_start ORDER BY round(avg(value), 6) DESC, factory))::INT AS place,
       factory, avg(value) AS avg_still_water, any_value(region_avg) AS region_avg_still_water
FROM taken GROUP BY region, hour_start, factory QUALIFY place <= 3"""

_LEVELS = {
    "fleet": "NULL::VARCHAR AS region, NULL::VARCHAR AS province, NULL::VARCHAR AS factory",
    "region": "region, NULL, NULL",
    "province": "region, province, NULL",
    "factory": "region, province, factory",
}

GEOGRAPHY_ROLLUP = "\nUNION ALL\n".join(
    f"""SELECT measure_name, {binned(3600)} AS hour_start, '{level}' AS level, {dimensions}, count(*) AS value_count,
               count(DISTINCT p.factory) AS factory_count,
               avg(value) AS avg_value, min(value) AS min_value, max(value) AS max_value
        FROM {POINTS} p GROUP BY ALL"""
    for level, dimensions in _LEVELS.items()
)
