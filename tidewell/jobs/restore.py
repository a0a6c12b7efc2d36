"""Restore exported records into a table, leaving its other records unchanged."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tidewell.functions.names import column
from tidewell.functions.values import MEASURE_COLUMNS
from tidewell.jobs import upsert
from tidewell.operators.columns import RESERVED_COLUMNS, to_column_name
from tidewell.operators.keyed import first_per_key, null_safe_join
from tidewell.operators.versions import READING_KEY
from tidewell.sources import storage
from tidewell.sources.dataset import SCHEMAS
from tidewell.sources.export_store import RECORD_COLUMNS, ExportStore
from tidewell.sources.exports import Export
from tidewell.sources.table import Table

log = logging.getLogger(__name__)

# Maps the typed value column names used by other export writers to our measure columns.
_EXPORT_TO_MEASURE_COLUMN = {
    f"measure_value::{tag.lower()}": name for tag, name in MEASURE_COLUMNS.items()
}


def report_problems(store: ExportStore, error_table: Table) -> int:
    """Overwrite ``error_table`` with the list of unreadable exports and files, and return their count."""
    error_count = error_table.replace(store.problems())
    log.info(
        "%d exports or files cannot be read; see %s", error_count, error_table.path
    )
    return error_count


def restore(
    store: ExportStore, table: Table, lineage_table: Table, error_table: Table
) -> int:
    """Merge overlapping exports into ``table``, taking each key's record from the latest export that has it.

    These exports are unversioned, so records written to the table by any other means are never overwritten.
    ``lineage_table`` stores one row per key and export, so exports can be restored in any grouping, or again after
    a repair, without double counting. Returns the number of changed records.
    """
    report_problems(store, error_table)
    dedup_keys = [*READING_KEY, "export_id"]
    records = store.records().filter(
        F.col("measure_name").isNotNull() & F.col("time").isNotNull()
    )
    periods = lineage_table.merge(
        records, lambda df: first_per_key(df, dedup_keys, ["file_no", "row_no"])
    )
    with storage.temporary_stages(table.spark):
        latest_df, merge_keys = upsert.align_merge_keys(
            storage.materialize(_get_latest_records(lineage_table.read(periods))), table
        )
        existing_df = storage.materialize(
            upsert.read_matching_records(table, latest_df, merge_keys)
        )
        eligible_df = null_safe_join(
            latest_df,
            existing_df.filter(F.col("export_id").isNull()),
            merge_keys,
            "left_anti",
        )
        return table.revise(
            null_safe_join(eligible_df, existing_df, latest_df.columns, "left_anti"),
            merge_keys,
        )


def restore_export(export: Export, table: Table, error_table: Table) -> int:
    """Upsert one export's files into ``table`` by version, and return the number of upserted records.

    A record is upserted and marked ``restored`` if its key is new or its version is higher. Records with a null
    measure name or time are dropped. ``error_table`` is overwritten with the list of unreadable files.
    """
    unreadable = export.unreadable_files()
    error_table.replace(
        table.spark.createDataFrame(
            list(unreadable.items()), "url string, problem string"
        ).coalesce(1)
    )
    log.info(
        "%d of %d files cannot be read; see %s",
        len(unreadable),
        len(export.urls),
        error_table.path,
    )

    export_df = replace(
        export, urls=[url for url in export.urls if url not in unreadable]
    ).read()
    empty_df = storage.create_empty_df(table.spark, SCHEMAS["readings"]).select(
        *upsert.RECORD_COLUMNS
    )
    records = export_df.select(*map(_to_table_column, export_df.schema)).unionByName(
        empty_df, allowMissingColumns=True
    )
    records = records.filter(
        F.col("measure_name").isNotNull() & F.col("time").isNotNull()
    )
    with storage.temporary_stages(table.spark):
        return upsert.upsert_by_version(
            storage.materialize(records.withColumn("restored", F.lit(True))), table
        )


def _to_table_column(field: StructField) -> Column:
    """Alias an exported column to its table column name. Unknown string columns are treated as dimensions."""
    if field.name in _EXPORT_TO_MEASURE_COLUMN:
        return column(field.name).alias(_EXPORT_TO_MEASURE_COLUMN[field.name])
    if (
        field.dataType != StringType()
        or field.name in RESERVED_COLUMNS
        or "name" in field.metadata
    ):
        return column(field.name)
    return column(field.name).alias(
        to_column_name(field.name), metadata={"name": field.name}
    )


def _get_latest_records(lineage_df: DataFrame) -> DataFrame:
    latest_record = F.max(
        F.struct("exported_at", "export_id", "measure_double", "measure_varchar")
    )
    return (
        lineage_df.groupBy(*READING_KEY)
        .agg(latest_record.alias("newest"), F.count("*").alias("export_count"))
        .select("*", "newest.*")
        .select(*RECORD_COLUMNS, "export_id", "export_count")
    )
