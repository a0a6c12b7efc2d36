"""DuckDB SQL equivalents of the standard analyses."""

from tidewell.plans.common_sql import (
    BIN_STATISTICS,
    IS_RECENT,
    POINTS,
    RECENT_STILL_WATER,
    RESAMPLED,
    SPLINED,
    TEN_SECOND_POINTS,
    binned,
    per_series_grid,
    rounded,
)

BINNED_PERCENTILES = f"""
SELECT province, region, factory, {binned(15)} AS binned_timestamp, {BIN_STATISTICS}
FROM {RECENT_STILL_WATER} GROUP BY 1, 2, 3, 4 ORDER BY binned_timestamp"""

ABOVE_FLEET_AVERAGE = f"""
WITH taken AS (SELECT * FROM {POINTS} WHERE measure_name = 'still_water' AND {IS_RECENT})
SELECT province, region, factory, avg(value) AS avg_still_water, (SELECT avg(value) FROM taken) AS fleet_avg_still_water
FROM taken GROUP BY 1, 2, 3
HAVING avg(value) > 1.1 * (SELECT avg(value) FROM taken) ORDER BY avg_still_water DESC"""

BINNED_AVERAGE = f"""
SELECT {binned(30)} AS binned_timestamp, {rounded("avg(value)")} AS avg_still_water, factory
FROM {RECENT_STILL_WATER} GROUP BY 1, 3 ORDER BY binned_timestamp"""

_BINS_ON_GRID = f"""observations AS (
    SELECT factory AS series, binned_timestamp AS time, avg_still_water AS value FROM ({BINNED_AVERAGE})),
{per_series_grid(15)}, {RESAMPLED}"""

GAPFILL_LINEAR = f"""
WITH {_BINS_ON_GRID}
SELECT series AS factory, time, {rounded("linear")} AS interpolated_still_water FROM resampled"""

GAPFILL_LOCF = f"""
WITH {_BINS_ON_GRID}
SELECT series AS factory, time, carried AS interpolated_still_water FROM resampled"""

GAPFILL_CONSTANT = f"""
WITH {_BINS_ON_GRID}
SELECT series AS factory, time, coalesce(observed, 10) AS interpolated_still_water FROM resampled"""

GAPFILL_SPLINE = f"""
WITH RECURSIVE {_BINS_ON_GRID}, {SPLINED}
SELECT series AS factory, time, {rounded("spline")} AS interpolated_still_water FROM splined"""

RESAMPLED_AVERAGE = f"""
WITH observations AS (SELECT factory AS series, time, avg(value) AS value FROM {RECENT_STILL_WATER} GROUP BY ALL),
{per_series_grid(1)}, {RESAMPLED}
SELECT series AS factory, avg(linear) AS avg_still_water FROM resampled GROUP BY 1 ORDER BY avg_still_water DESC"""

_SERIES = "list({'time': time, 'value': linear} ORDER BY time)"

THRESHOLD_FRACTION = f"""
WITH {TEN_SECOND_POINTS}
SELECT series AS factory,
       coalesce({_SERIES} FILTER (WHERE above), []) AS still_water_above_threshold,
       count(*) FILTER (WHERE above) AS count_still_water_above_threshold,
       {rounded("avg(above::INT)", 4)} AS fraction_still_water_above_threshold
FROM (SELECT *, linear - 70 > 1e-9 AS above FROM resampled) GROUP BY 1"""

BELOW_THRESHOLD_AFTER_WARMUP = f"""
WITH {TEN_SECOND_POINTS}
SELECT series AS factory,
       coalesce({_SERIES} FILTER (WHERE 75 - linear > 1e-9 AND time > oldest + INTERVAL 1 MINUTE), [])
           AS still_water_below_threshold
FROM (SELECT *, min(time) OVER (PARTITION BY series) AS oldest FROM resampled) GROUP BY 1"""

RESAMPLED_COUNT = f"""
WITH {TEN_SECOND_POINTS}
SELECT series AS factory, count(*)::DOUBLE AS count_still_water FROM resampled GROUP BY 1"""

RESAMPLED_MEAN = f"""
WITH {TEN_SECOND_POINTS}
SELECT series AS factory, avg(linear) AS avg_still_water FROM resampled GROUP BY 1"""

_ANALYSES = {
    "binned_percentiles": BINNED_PERCENTILES,
    "above_fleet_average": ABOVE_FLEET_AVERAGE,
    "binned_average": BINNED_AVERAGE,
    "gapfill_linear": GAPFILL_LINEAR,
    "gapfill_locf": GAPFILL_LOCF,
    "gapfill_constant": GAPFILL_CONSTANT,
    "gapfill_spline": GAPFILL_SPLINE,
    "resampled_average": RESAMPLED_AVERAGE,
    "threshold_fraction": THRESHOLD_FRACTION,
    "below_threshold_after_warmup": BELOW_THRESHOLD_AFTER_WARMUP,
    "resampled_count": RESAMPLED_COUNT,
    "resampled_mean": RESAMPLED_MEAN,
}

RUN_ALL_ANALYSES = "\nUNION ALL\n".join(
    f"SELECT {query_no} AS query_no, '{name}' AS analysis, count(*) AS row_count FROM ({statement})"
    for query_no, (name, statement) in enumerate(_ANALYSES.items(), start=1)
)
