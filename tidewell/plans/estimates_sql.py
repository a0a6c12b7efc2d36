"""DuckDB reference SQL for the models that have a unique exact solution."""

from tidewell.plans.common_sql import (
    FACTORY_POINTS,
    NOW,
    POINTS,
    RECENT_STILL_WATER,
    binned,
    seconds,
)

CLIPPED_FLEET_AVERAGE = f"""
WITH RECURSIVE remaining AS (
    SELECT measure_name, value, 0 AS pass FROM {POINTS}
    UNION ALL
    SELECT measure_name, value, pass + 1 FROM remaining WHERE pass < 20 WINDOW w AS (PARTITION BY measure_name)
    QUALIFY abs(value - avg(value) OVER w) - 3 * stddev_pop(value) OVER w <= 1e-9),
passes AS (
    SELECT measure_name, pass, count(*) AS size, avg(value) AS mean, stddev_pop(value) AS spread
    FROM remaining GROUP BY 1, 2)
SELECT measure_name, (count(DISTINCT size) - 1)::INT AS rounds, min(size) AS kept_count,
       max(size) - min(size) AS dropped_count,
       arg_max(mean, pass) AS clipped_avg, arg_max(spread, pass) AS clipped_stddev
FROM passes GROUP BY 1"""

FACTORY_TREND_FORECAST = f"""
WITH taken AS (SELECT *, {seconds(NOW, "time")} / 3600 AS hours FROM {RECENT_STILL_WATER}),
lines AS (
    SELECT factory, regr_slope(value, hours) AS slope_per_hour, regr_intercept(value, hours) AS level_now
    FROM taken GROUP BY 1 HAVING {seconds("min(time)", "max(time)")} >= 60)
SELECT factory, count(*) AS value_count, slope_per_hour, level_now, level_now + slope_per_hour / 4 AS forecast,
       sqrt(avg((value - level_now - slope_per_hour * hours) ** 2)) AS rmse
FROM taken JOIN lines USING (factory) GROUP BY factory, slope_per_hour, level_now"""

# Ordinary least squares baseline over the same bins, which learned_gapfill must match or outperform.
LEAST_SQUARES_GAPFILL = f"""
WITH bins AS (
    SELECT factory, {binned(30)} AS binned_timestamp, avg(value) FILTER (WHERE measure_name = 'power_kw') AS power_kw,
           avg(value) FILTER (WHERE measure_name = 'still_water') AS observed
    FROM {FACTORY_POINTS} GROUP BY 1, 2 HAVING power_kw IS NOT NULL),
roles AS (
    SELECT *, CASE WHEN observed IS NULL THEN 'gap' WHEN epoch_us(binned_timestamp) % 150000000 = 0 THEN 'test'
                   ELSE 'train' END AS bin_role
    FROM bins),
lines AS (
    SELECT factory, regr_slope(observed, power_kw) AS slope, regr_intercept(observed, power_kw) AS intercept
    FROM roles WHERE bin_role = 'train' GROUP BY 1 HAVING count(*) >= 10 AND count(DISTINCT power_kw) > 1)
SELECT factory, binned_timestamp, bin_role, power_kw, observed, intercept + slope * power_kw AS estimate
FROM roles JOIN lines USING (factory)"""
