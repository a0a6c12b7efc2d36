"""DuckDB SQL equivalents of the power resampling queries."""

from tidewell.plans.common_sql import (
    FACTORY_POINTS,
    IS_RECENT,
    RESAMPLED,
    SPLINED,
    per_series_grid,
)

_POWER_ON_GRID = f"""observations AS (
    SELECT factory AS series, time, avg(value) AS value
    FROM {FACTORY_POINTS} WHERE measure_name = 'power_kw' AND {IS_RECENT} GROUP BY ALL),
{per_series_grid(10)}, {RESAMPLED}"""

POWER_BY_LINES = f"WITH {_POWER_ON_GRID} SELECT series AS factory, time, linear AS power_kw FROM resampled"

POWER_CARRIED_FORWARD = f"WITH {_POWER_ON_GRID} SELECT series AS factory, time, carried AS power_kw FROM resampled"

POWER_OR_ZERO = f"""
WITH {_POWER_ON_GRID} SELECT series AS factory, time, coalesce(observed, 0) AS power_kw FROM resampled"""

POWER_BY_SPLINE = f"""
WITH RECURSIVE {_POWER_ON_GRID}, {SPLINED} SELECT series AS factory, time, spline AS power_kw FROM splined"""
