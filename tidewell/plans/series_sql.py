"""DuckDB SQL equivalents of the queries on time series array columns."""

from tidewell.plans.common_sql import FACTORY_POINTS, RESAMPLED, SPLINED, binned, ticks

CREATE_TIME_SERIES = f"""
SELECT factory, measure_name, {binned(600)} AS block_start,
       list({{'time': time, 'value': value}} ORDER BY time) AS series, count(*) AS point_count
FROM (SELECT factory, measure_name, time, avg(value) AS value FROM {FACTORY_POINTS} GROUP BY ALL) GROUP BY 1, 2, 3"""

UNNEST_SERIES = """
SELECT block_id, (position - 1)::INT AS point_no, factory, measure_name, point.time AS time, point.value AS value
FROM (SELECT block_id, factory, measure_name, unnest(points) AS point, generate_subscripts(points, 1) AS position
      FROM series_blocks)"""

_VALID_POINTS = (
    f"(SELECT * FROM ({UNNEST_SERIES}) WHERE time IS NOT NULL AND isfinite(value))"
)

SERIES_FILTER = """
SELECT block_id, oldest_time,
       [p FOR p IN points IF isfinite(p.value) AND p.value < 75 AND p.time > oldest_time + INTERVAL 1 MINUTE] AS kept,
       len(kept)::INT AS kept_count
FROM (SELECT *, list_min([p.time FOR p IN points]) AS oldest_time FROM series_blocks)"""

SERIES_REDUCE = f"""
SELECT block_id, count(value) AS point_count, count(*) FILTER (WHERE value = 0) AS zero_count,
       count(*) FILTER (WHERE value > 70) AS high_count,
       avg((value > 70)::INT) AS high_fraction, avg(value) AS avg_value,
       list_reduce(list(value ORDER BY time, point_no), lambda level, next: 0.8 * level + 0.2 * next) AS smoothed
FROM (SELECT block_id FROM series_blocks) LEFT JOIN {_VALID_POINTS} USING (block_id) GROUP BY block_id"""

SERIES_INTERPOLATE = f"""
WITH RECURSIVE observations AS (
    SELECT block_id AS series, time, avg(value) AS value FROM {_VALID_POINTS} GROUP BY ALL),
spans AS (
    SELECT series, min(time) - INTERVAL 30 SECONDS AS start, max(time) + INTERVAL 30 SECONDS AS stop
    FROM observations GROUP BY series),
grid AS (
    SELECT * FROM (SELECT series, start, {ticks(binned(15, "start"), "stop", 15)} AS time FROM spans)
    WHERE time >= start),
{RESAMPLED}, {SPLINED}
SELECT series AS block_id, time, linear AS linear_value, spline AS spline_value, carried AS locf_value,
       coalesce(observed, 10) AS fill_value
FROM splined"""

SERIES_SPARKLINES = f"""
WITH observations AS (SELECT block_id AS series, time, avg(value) AS value FROM {_VALID_POINTS} GROUP BY ALL),
spans AS (
    SELECT series, epoch_us(min(time)) AS start, epoch_us(max(time)) - start AS span FROM observations GROUP BY 1),
grid AS (SELECT series, make_timestamptz(start + span * unnest(range(16)) // 15) AS time FROM spans),
{RESAMPLED}
SELECT block_id,
       (SELECT list({{'time': time, 'value': linear}} ORDER BY time) FROM resampled WHERE series = block_id)
           AS sparkline
FROM series_blocks"""

RENDER_ROWS = """
SELECT block_id,
       '{block_id=' || block_id || ', factory=' || coalesce(factory, 'NULL')
       || ', measure_name=' || measure_name || ', '
       || if(origin IS NULL, 'origin=NULL',
             '{province=' || coalesce(origin.province, 'NULL') || ', region=' || coalesce(origin.region, 'NULL') || '}')
       || ', tags='
       || if(tags IS NULL, 'NULL', concat('[', array_to_string([coalesce(tag, 'NULL') FOR tag IN tags], ', '), ']'))
       || ', '
       || if(points IS NULL, 'points=NULL', concat('[', array_to_string([
              if(p IS NULL, 'NULL',
                 '{time=' || coalesce(strftime(make_timestamp(epoch_us(p.time)), '%Y-%m-%d %H:%M:%S.%f'), 'NULL')
                 || ', value=' || coalesce(p.value::VARCHAR, 'NULL') || '}')
              FOR p IN points], ', '), ']'))
       || '}' AS rendered
FROM series_blocks"""
