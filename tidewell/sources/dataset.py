"""Read the raw telemetry tables with explicit schemas. Each table is one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

_NAME_VALUE_ARRAY_TYPE = "array<struct<name:string,value:string>>"
_LINES_SCHEMA = "file_id bigint, line_no bigint, loaded_at timestamp, line string"

SCHEMAS = {
    "readings": """
        reading_id bigint, province string, region string, factory string, measure_name string,
        time timestamp, measure_double double, measure_bigint bigint, measure_varchar string,
        measure_boolean boolean, version bigint, arrived_at timestamp""",
    "corrections": """
        correction_id bigint, sent_at timestamp, province string, region string, factory string,
        measure_name string, time timestamp, measure_double double, version bigint""",
    "measure_lines": _LINES_SCHEMA,
    "shopping_lines": _LINES_SCHEMA,
    "write_requests": f"""
        request_id bigint, sent_at timestamp,
        common struct<dimensions:{_NAME_VALUE_ARRAY_TYPE}, measure_type:string, time:string, version:bigint>,
        records array<struct<dimensions:{_NAME_VALUE_ARRAY_TYPE}, measure_name:string, measure_value:string,
                             measure_type:string, time:string, version:bigint>>""",
    "series_blocks": """
        block_id bigint, factory string, measure_name string, origin struct<province:string,region:string>,
        tags array<string>, points array<struct<time:timestamp,value:double>>""",
    "export_runs": """
        export_id bigint, exported_at timestamp, partition_by array<string>, manifest string, metadata string""",
    "export_objects": "url string, body binary",
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, table_name: str, fan_out: bool = False
) -> DataFrame:
    """Read a raw table from ``data_dir``.

    Set ``fan_out`` for expensive per-row work such as parsing or compression. The table is then
    repartitioned if its input splits would leave at least half the cores idle. Larger tables are unchanged.
    """
    df = spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if fan_out and df.rdd.getNumPartitions() * 2 <= parallelism
        else df
    )
