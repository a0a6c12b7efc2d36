"""DuckDB SQL for the expected results of the multi-run table workflows."""

from tidewell.plans.common_sql import (
    FINITE_FILTER,
    IS_DUE_FOR_EXPORT,
    IS_RECENT,
    NOW,
    VALUES,
    binned,
)
from tidewell.plans.loading_sql import MEASURE_LINES
from tidewell.plans.upkeep_sql import RECORD_KEY, PRECEDENCE_ORDER, UPSERT_VERSIONED

_READINGS = "(SELECT * REPLACE (coalesce(version, 1) AS version) FROM readings)"
_CORRECTIONS = "(SELECT * REPLACE (coalesce(version, 1) AS version) FROM corrections WHERE isfinite(measure_double))"
_COMPACTED = f"(FROM {_READINGS} QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY {PRECEDENCE_ORDER}) = 1)"
_DIMENSIONS = """[d FOR d IN [{'name': 'factory', 'value': factory}, {'name': 'province', 'value': province},
                              {'name': 'region', 'value': region}] IF d.value IS NOT NULL] AS dimensions"""

COMPACT_LOAD_CORRECT = f"""
SELECT dimensions, measure_name, time, version, {VALUES}
FROM (SELECT *, {_DIMENSIONS}, 1 AS run FROM {_READINGS}
      UNION ALL BY NAME SELECT *, 1 AS version, 2 AS run FROM {MEASURE_LINES} WHERE reason IS NULL
      UNION ALL BY NAME SELECT *, {_DIMENSIONS}, 3 AS run FROM {_CORRECTIONS})
QUALIFY row_number() OVER (PARTITION BY dimensions, measure_name, time
                           ORDER BY version DESC, run, arrived_at, reading_id, loaded_at, file_id, line_no,
                                    sent_at, correction_id) = 1"""

UNLOAD_RESTORE_MERGE = f"""
SELECT {RECORD_KEY}, version, {VALUES}, restored
FROM (SELECT *, true AS restored FROM {_COMPACTED} WHERE {IS_DUE_FOR_EXPORT}
      UNION ALL BY NAME SELECT *, false AS restored FROM {_CORRECTIONS})
QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY version DESC, restored, sent_at, correction_id) = 1"""

RUN_SQL_STATEMENTS = f"""
WITH corrected AS ({UPSERT_VERSIONED})
SELECT statement_no, factory, measure_name, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
       max(version) AS max_version, avg(measure_double) {FINITE_FILTER} AS avg_double,
       list_sort(string_split('{RECORD_KEY}, version, {VALUES}', ', ')) AS result_columns
FROM (SELECT *, 1 AS statement_no FROM {_COMPACTED}
      UNION ALL BY NAME SELECT *, 2 AS statement_no FROM corrected WHERE {IS_RECENT}
      UNION ALL BY NAME SELECT *, 3 AS statement_no FROM corrected WHERE {IS_DUE_FOR_EXPORT})
GROUP BY 1, 2, 3"""

# Assign each write to the first nightly run whose cutoff includes its send time. Drop it if the previous run
# has already expired its event time.
HISTORY_ACROSS_NIGHTS = f"""
WITH writes AS (
    SELECT *, CASE WHEN sent <= {NOW} - INTERVAL 48 HOURS THEN 1 WHEN sent <= {NOW} - INTERVAL 24 HOURS THEN 2
                   ELSE 3 END AS night
    FROM (SELECT *, arrived_at AS sent, 1 AS step, reading_id AS id FROM {_READINGS}
          UNION ALL BY NAME SELECT *, sent_at AS sent, 2 AS step, correction_id AS id FROM {_CORRECTIONS})),
held AS (
    FROM writes WHERE night = 1 OR time >= {NOW} - to_hours(24 * (11 - night))
    QUALIFY row_number() OVER (PARTITION BY {RECORD_KEY} ORDER BY version DESC, night, step, sent, id) = 1)
SELECT factory, measure_name, hour_start,
       CASE WHEN hour_start >= {NOW} - INTERVAL 24 HOURS THEN 'hot'
            WHEN hour_start >= {NOW} - INTERVAL 168 HOURS THEN 'cold' ELSE 'expired' END AS tier,
       count(*) AS record_count, avg(measure_double) {FINITE_FILTER} AS avg_value,
       min(measure_double) {FINITE_FILTER} AS min_value, max(measure_double) {FINITE_FILTER} AS max_value
FROM (SELECT *, {binned(3600)} AS hour_start FROM held) GROUP BY 1, 2, 3"""
