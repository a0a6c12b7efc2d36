"""DuckDB reference SQL for the export queries, except those that decompress stored files, which SQL cannot do."""

from tidewell.plans.common_sql import IS_DUE_FOR_EXPORT, RECENT_STILL_WATER, binned
from tidewell.plans.loading_sql import SHOPPING_LINES

EXPORT_QUERY = f"SELECT * FROM readings WHERE {IS_DUE_FOR_EXPORT}"

_NAMED_TEXT_COLUMNS = ", ".join(
    f"nullif([f[i] FOR i IN [1, 2, 3, 4, 5, 6, 8, 9, 10] IF h[i] = '{name}'][1], '') AS {name}"
    for name in ("shop", "customer", "action", "search", "item")
)

SHOPPING_LOAD_EXPORT = f"""
SELECT file_id, line_no, time, {_NAMED_TEXT_COLUMNS}, amount
FROM {SHOPPING_LINES} WHERE reason IS NULL AND {IS_DUE_FOR_EXPORT}"""

EXPORT_SERIES_RESULTS = f"""
SELECT unnest(['csv', 'parquet']) AS file_format, factory,
       list({{'time': time, 'value': value}} ORDER BY time) AS series, count(*) AS point_count
FROM (SELECT factory, {binned(30)} AS time, avg(value) AS value FROM {RECENT_STILL_WATER} GROUP BY 1, 2)
GROUP BY factory"""

EXPORT_MANIFEST = """
WITH parsed AS (
    SELECT export_id, partition_by,
           TRY_CAST(json_extract(TRY_CAST(manifest AS JSON), '$.result_files') AS JSON[]) AS files,
           TRY_CAST(json_extract(TRY_CAST(metadata AS JSON), '$.ColumnInfo') AS JSON[]) AS described
    FROM export_runs)
SELECT export_id, (generate_subscripts(files, 1) - 1)::INT AS file_no,
       json_extract_string(unnest(files), '$.url') AS url, len(files)::INT AS file_count,
       list_filter([json_extract_string(c, '$.Name') FOR c IN described],
                   lambda name: list_contains(partition_by, name) IS NOT TRUE) AS file_columns
FROM parsed"""
