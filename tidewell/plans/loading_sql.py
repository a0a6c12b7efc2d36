"""DuckDB SQL equivalents of the ingestion queries. DuckDB lists are 1-indexed."""

from tidewell.plans.common_sql import (
    BIN_STATISTICS,
    IS_RECENT,
    VALUES,
    as_double,
    binned,
    rounded,
)

_LINE_TIME = "make_timestamptz(epoch_us(loaded_at) - line_no * 50000)"

_TYPED_VALUES = f"""
    CASE WHEN measure_type = 'DOUBLE' THEN {as_double("measure_value")} END AS measure_double,
    CASE WHEN measure_type = 'BIGINT' AND regexp_full_match(measure_value, '[+-]?[0-9]+')
         THEN TRY_CAST(measure_value AS BIGINT) END AS measure_bigint,
    CASE WHEN measure_type = 'VARCHAR' THEN nullif(measure_value, '') END AS measure_varchar,
    CASE WHEN measure_type = 'BOOLEAN' AND lower(measure_value) IN ('true', 'false')
         THEN lower(measure_value) = 'true' END AS measure_boolean"""

_REJECT_REASON = """
    CASE WHEN well_formed IS NOT TRUE THEN 'malformed_row'
         WHEN coalesce(measure_type, '') NOT IN ('DOUBLE', 'BIGINT', 'VARCHAR', 'BOOLEAN') THEN 'unknown_type'
         WHEN measure_double IS NULL AND measure_bigint IS NULL AND measure_varchar IS NULL AND measure_boolean IS NULL
         THEN 'bad_value' END AS reason"""

MEASURE_LINES = f"""(
    SELECT *, {_TYPED_VALUES}, {_REJECT_REASON}
    FROM (SELECT *, {_LINE_TIME} AS time, f[7] AS measure_name, f[8] AS measure_value, f[9] AS measure_type,
                 list_sort([{{'name': f[i], 'value': f[i + 1]}} FOR i IN [1, 3, 5]]) AS dimensions,
                 len(f) >= 9 AND NOT list_contains(f[1:9], '') AND list_unique([f[1], f[3], f[5]]) = 3 AS well_formed
          FROM (SELECT *, string_split(line, ',') AS f FROM measure_lines)))"""

SHOPPING_LINES = f"""(
    SELECT *, {_LINE_TIME} AS time, {as_double("f[11]")} AS amount,
           [{{'name': h[i], 'value': f[i]}} FOR i IN [1, 2, 3, 4, 5, 6]] AS dimensions,
           [{{'name': h[i], 'value': f[i]}} FOR i IN [8, 9, 10] IF f[i] <> ''] AS text_measures,
           CASE WHEN coalesce(len(h), 0) < 11 THEN 'bad_header'
                WHEN len(f) < 11 THEN 'malformed_row'
                WHEN f[11] <> '' AND amount IS NULL THEN 'bad_value'
                WHEN f[8:11] = ['', '', '', ''] THEN 'no_measures' END AS reason
    FROM (SELECT *, string_split(line, ',') AS f FROM shopping_lines WHERE line_no <> 0)
    LEFT JOIN (SELECT file_id, string_split(line, ',') AS h FROM shopping_lines WHERE line_no = 0) USING (file_id))"""


def _dimension(name: str) -> str:
    return f"nullif([d.value FOR d IN dimensions IF d.name = '{name}'][1], '')"


CREATE_LOAD_REPORT = f"""
SELECT province, region, factory, {binned(15)} AS binned_timestamp, {BIN_STATISTICS}
FROM (SELECT {_dimension("province")} AS province, {_dimension("region")} AS region,
             {_dimension("factory")} AS factory, time, measure_double AS value
      FROM {MEASURE_LINES} WHERE reason IS NULL AND measure_name = 'still_water' AND measure_type = 'DOUBLE')
WHERE factory IS NOT NULL AND {IS_RECENT} GROUP BY 1, 2, 3, 4 ORDER BY binned_timestamp"""

ASSIGN_EVENT_TIME = f"""
SELECT 'single' AS layout, file_id, line_no, {_LINE_TIME} AS time FROM measure_lines
UNION ALL
SELECT 'multi', file_id, line_no, {_LINE_TIME} FROM shopping_lines WHERE line_no <> 0"""

INGEST_CSV_SINGLE = f"""
SELECT file_id, line_no, dimensions, measure_name, time, {VALUES} FROM {MEASURE_LINES} WHERE reason IS NULL"""

INGEST_CSV_SINGLE_REJECTS = f"SELECT file_id, line_no, line, reason FROM {MEASURE_LINES} WHERE reason IS NOT NULL"

INGEST_CSV_RESUME = f"""
SELECT file_id, count(*) AS line_count, count(*) - count(reason) AS loaded_count, count(reason) AS rejected_count,
       min(time) FILTER (WHERE reason IS NULL) AS first_time, max(time) FILTER (WHERE reason IS NULL) AS last_time
FROM {MEASURE_LINES} GROUP BY file_id"""

INGEST_CSV_MULTI = f"""
SELECT file_id, line_no, 'metrics' AS measure_name, time, dimensions, text_measures,
       h[11] AS number_name, amount AS number_value
FROM {SHOPPING_LINES} WHERE reason IS NULL"""

INGEST_CSV_MULTI_REJECTS = f"SELECT file_id, line_no, line, reason FROM {SHOPPING_LINES} WHERE reason IS NOT NULL"

MULTI_TO_SINGLE_MEASURE = f"""
SELECT file_id, line_no, field_no, time, h[field_no + 1] AS measure_name,
       CASE WHEN field_no < 10 THEN f[field_no + 1] END AS measure_varchar,
       CASE WHEN field_no = 10 THEN amount END AS measure_double
FROM (SELECT *, unnest([7, 8, 9, 10]) AS field_no FROM {SHOPPING_LINES} WHERE reason IS NULL)
WHERE f[field_no + 1] <> ''"""

SHOPPING_BINNED_AMOUNTS = f"""
SELECT {_dimension("shop")} AS shop, {binned(60)} AS binned_timestamp, count(*) AS record_count,
       count(DISTINCT {_dimension("visit")}) AS visit_count, count(amount) AS amount_count,
       {rounded("sum(amount)")} AS amount_total
FROM {SHOPPING_LINES} WHERE reason IS NULL GROUP BY 1, 2"""

_EXPANDED_REQUESTS = """(
    SELECT request_id, (position - 1)::INT AS record_index,
           list_concat(coalesce(r.dimensions, []), list_filter(common.dimensions,
               lambda shared: list_contains([own.name FOR own IN r.dimensions], shared.name) IS NOT TRUE)
           ) AS dimensions,
           r.measure_name AS measure_name, r.measure_value AS measure_value,
           coalesce(r.measure_type, common.measure_type) AS measure_type, coalesce(r.time, common.time) AS time_text,
           coalesce(r.version, common.version, 1) AS version, sent_at
    FROM (SELECT request_id, sent_at, common, unnest(records) AS r, generate_subscripts(records, 1) AS position
          FROM (SELECT DISTINCT ON (request_id) * FROM write_requests)))"""

VALIDATED_REQUESTS = f"""(
    SELECT * REPLACE (list_sort(dimensions) AS dimensions), {_TYPED_VALUES}, {_REJECT_REASON}
    FROM (SELECT *,
                 CASE WHEN regexp_full_match(time_text, '[0-9]{{1,13}}')
                      THEN make_timestamptz(time_text::BIGINT * 1000) END AS time,
                 measure_name <> '' AND time IS NOT NULL AND len(dimensions) > 0 AND len(dimensions) =
                     list_unique([d.name FOR d IN dimensions IF d.name <> '' AND d.value <> '']) AS well_formed
          FROM {_EXPANDED_REQUESTS}))"""

WRITE_RECORDS = f"""
SELECT request_id, record_index, dimensions, measure_name, time, version, {VALUES}
FROM {VALIDATED_REQUESTS} WHERE reason IS NULL"""

WRITE_COMMON_ATTRIBUTES = f"SELECT * EXCLUDE (sent_at) FROM {_EXPANDED_REQUESTS}"

WRITE_RECORDS_REJECTS = f"SELECT request_id, record_index, reason FROM {VALIDATED_REQUESTS} WHERE reason IS NOT NULL"

DIMENSION_CATALOG = """
WITH stated AS (
    SELECT request_id, sent_at, unnest(common.dimensions) AS pair FROM write_requests
    UNION ALL
    SELECT request_id, sent_at, unnest(r.dimensions) FROM (SELECT *, unnest(records) AS r FROM write_requests))
SELECT pair.name AS dimension_name, count(DISTINCT request_id) AS request_count,
       count(DISTINCT pair.value) AS value_count, min(sent_at) AS first_seen, max(sent_at) AS last_seen
FROM stated WHERE pair.name <> '' GROUP BY 1"""
