"""DuckDB SQL equivalents of the versioned upsert, compaction and retention queries."""

from tidewell.plans.common_sql import (
    FINITE_FILTER,
    NOW,
    VALUES,
    binned,
    seconds,
    utc_date,
)
from tidewell.plans.loading_sql import VALIDATED_REQUESTS, WRITE_RECORDS
from tidewell.plans.upkeep import FACTORY_MEASURES

RECORD_KEY = "province, region, factory, measure_name, time"
PRECEDENCE_ORDER = "coalesce(version, 1) DESC, arrived_at, reading_id"

_STORED_CTE = f"""stored AS (
    SELECT * REPLACE (coalesce(version, 1) AS version) FROM readings
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY {PRECEDENCE_ORDER}) = 1)"""

# For each record key, "events" contains the stored record and its corrections; "final" is the resulting record.
_CORRECTED_CTES = f"""{_STORED_CTE},
sequenced AS (
    SELECT *, max(version) OVER (PARTITION BY {RECORD_KEY} ORDER BY sent_at NULLS FIRST, correction_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held_version,
           first_value(measure_double) OVER (PARTITION BY {RECORD_KEY}, version
                                             ORDER BY sent_at NULLS FIRST, correction_id) AS first_of_version
    FROM (SELECT * FROM stored UNION ALL BY NAME
          SELECT * REPLACE (coalesce(version, 1) AS version) FROM corrections WHERE isfinite(measure_double))),
events AS (
    SELECT *, CASE WHEN correction_id IS NULL THEN 'stored' WHEN held_version IS NULL THEN 'inserted'
                   WHEN version > held_version THEN 'updated' WHEN version < held_version THEN 'stale_version'
                   WHEN measure_double = first_of_version THEN 'unchanged' ELSE 'version_conflict' END AS outcome
    FROM sequenced
    UNION ALL BY NAME
    SELECT *, 'bad_value' AS outcome FROM corrections WHERE isfinite(measure_double) IS NOT TRUE),
held AS (SELECT * FROM events WHERE outcome IN ('stored', 'inserted', 'updated')),
final AS (SELECT * FROM held QUALIFY version = max(version) OVER (PARTITION BY {RECORD_KEY}))"""


def _build_tier_sql(expired_tier: str, time_column: str = "time") -> str:
    return f"""CASE WHEN {time_column} >= {NOW} - INTERVAL 24 HOURS THEN 'hot'
                    WHEN {time_column} >= {NOW} - INTERVAL 168 HOURS THEN 'cold' ELSE '{expired_tier}' END"""


WRITE_RECORDS_UPSERT = f"""{WRITE_RECORDS}
QUALIFY row_number() OVER (PARTITION BY dimensions, measure_name, time
                           ORDER BY version DESC, sent_at, request_id, record_index) = 1"""

REJECTED_REQUEST_RECORDS = f"""
SELECT request_id, record_index, if(version < existing_version, 'stale_version', 'version_conflict') AS reason,
       existing_version
FROM (SELECT *, ({VALUES}) AS content,
             max(version) OVER (PARTITION BY dimensions, measure_name, time ORDER BY sent_at, request_id, record_index
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS existing_version,
             first_value(content) OVER (PARTITION BY dimensions, measure_name, time, version
                                        ORDER BY sent_at, request_id, record_index) AS first_of_version
      FROM {VALIDATED_REQUESTS} WHERE reason IS NULL)
WHERE version < existing_version OR version = existing_version AND content IS DISTINCT FROM first_of_version"""

UPSERT_VERSIONED = (
    f"WITH {_CORRECTED_CTES} SELECT {RECORD_KEY}, version, {VALUES} FROM final"
)

WRITE_IDEMPOTENT = f"""
WITH {_CORRECTED_CTES},
passes AS (
    SELECT 1 AS pass_no, measure_name, outcome FROM events WHERE outcome <> 'stored'
    UNION ALL
    SELECT 2, c.measure_name,
           CASE WHEN isfinite(c.measure_double) IS NOT TRUE THEN 'bad_value' WHEN f.version IS NULL THEN 'inserted'
                WHEN coalesce(c.version, 1) > f.version THEN 'updated'
                WHEN coalesce(c.version, 1) = f.version AND c.measure_double = f.measure_double THEN 'unchanged'
                ELSE 'refused' END
    FROM corrections c LEFT JOIN final f
      ON c.time = f.time AND c.measure_name = f.measure_name AND c.factory IS NOT DISTINCT FROM f.factory
         AND c.province IS NOT DISTINCT FROM f.province AND c.region IS NOT DISTINCT FROM f.region)
SELECT pass_no, measure_name, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'updated') AS updated,
       count(*) FILTER (WHERE outcome = 'unchanged') AS unchanged,
       count(*) - inserted - updated - unchanged AS rejected,
       (SELECT count(*) FROM final WHERE final.measure_name = passes.measure_name) AS table_rows
FROM passes GROUP BY 1, 2"""

REJECTED_RECORDS = f"""
WITH {_CORRECTED_CTES}
SELECT correction_id, outcome AS reason, held_version AS existing_version
FROM events WHERE outcome IN ('bad_value', 'stale_version', 'version_conflict')"""

UPSERT_VERSION_HISTORY = f"""
WITH {_CORRECTED_CTES}
SELECT {RECORD_KEY}, version, measure_double, sent_at AS valid_from,
       lead(sent_at) OVER (PARTITION BY {RECORD_KEY} ORDER BY version) AS valid_to
FROM held QUALIFY valid_from IS NOT NULL OR valid_to IS NOT NULL"""

UPSERT_REFRESH_BINS = f"""
WITH {_CORRECTED_CTES}
SELECT factory, measure_name, {binned(30)} AS binned_timestamp, count(*) AS value_count,
       avg(measure_double) AS avg_value, count(correction_id) > 0 AS refreshed
FROM final WHERE isfinite(measure_double) GROUP BY 1, 2, 3"""

COMPACT_READINGS = f"""
WITH versioned AS (SELECT * REPLACE (coalesce(version, 1) AS version) FROM readings)
SELECT *, count(*) OVER (PARTITION BY {RECORD_KEY}) AS copies,
       count(*) OVER (PARTITION BY {RECORD_KEY}, version)
           > count(*) OVER (PARTITION BY {RECORD_KEY}, version, {VALUES}) AS conflicted
FROM versioned QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY {PRECEDENCE_ORDER}) = 1"""

_WIDE_COLUMNS = ", ".join(
    f"max({value_column}) FILTER (WHERE measure_name = '{measure}') AS {measure}"
    for measure, value_column in FACTORY_MEASURES.items()
)

SINGLE_TO_MULTI_MEASURE = f"""
WITH {_STORED_CTE}
SELECT province, region, factory, time, {_WIDE_COLUMNS}
FROM stored WHERE measure_name IN {tuple(FACTORY_MEASURES)} GROUP BY 1, 2, 3, 4"""

APPLY_RETENTION = f"SELECT *, {_build_tier_sql('expired')} AS tier FROM readings WHERE tier <> 'expired'"

RETENTION_ROLLUP = f"""
SELECT factory, measure_name, hour_start, {_build_tier_sql("expired", "hour_start")} AS tier, count(*) AS row_count,
       count(*) {FINITE_FILTER} AS value_count, avg(measure_double) {FINITE_FILTER} AS avg_value,
       min(measure_double) {FINITE_FILTER} AS min_value, max(measure_double) {FINITE_FILTER} AS max_value
FROM (SELECT *, {binned(3600)} AS hour_start FROM readings WHERE time < {NOW} - INTERVAL 24 HOURS) GROUP BY 1, 2, 3"""

CORRECT_ARCHIVE_EXPIRE = f"""
WITH {_CORRECTED_CTES}
SELECT {_build_tier_sql("archived")} AS tier, measure_name, count(*) AS record_count, count(correction_id) AS corrected_count,
       avg(measure_double) {FINITE_FILTER} AS avg_double
FROM final GROUP BY 1, 2"""

LATE_ARRIVAL_REPORT = f"""
SELECT factory, {utc_date("arrived_at")} AS arrival_date, count(*) AS record_count,
       count(*) FILTER (WHERE delay < 0) AS early_count, count(*) FILTER (WHERE delay > 600) AS late_count,
       count(*) FILTER (WHERE delay > 86400) AS past_hot_count, max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT ON (reading_id) *, {seconds("time", "arrived_at")} AS delay FROM readings) GROUP BY 1, 2"""
