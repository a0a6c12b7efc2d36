"""Queries that write, read, audit and restore exports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import FACTORY, MEAN_BIN
from tidewell.functions.numbers import finite_or_null
from tidewell.functions.series import create_time_series
from tidewell.jobs import modes, restore
from tidewell.operators import binning
from tidewell.operators.columns import unpivot_pairs
from tidewell.plans.common import (
    new_database,
    new_table,
    now,
    readings,
    recent_still_water,
)
from tidewell.sources import multi_measure_csv, storage
from tidewell.sources.dataset import read_table
from tidewell.sources.export_store import ExportStore
from tidewell.sources.exports import FORMATS, export


def export_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the last two days as gzipped CSV, and read them back using the manifest and metadata."""
    df = read_table(spark, sf_dir, "readings", fan_out=True)
    return modes.unload_recent(
        df, storage.work_folder(spark, "export"), now(spark)
    ).export.read()


def export_partitioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the last two days partitioned by region and measure, and summarise each partition's files."""
    partition_columns = ("region", "measure_name")
    prefix = storage.work_folder(spark, "export")
    exported = modes.unload_recent(
        readings(spark, sf_dir), prefix, now(spark), partition_by=partition_columns
    ).export
    return (
        exported.read()
        .withColumn("file", F.input_file_name())
        .groupBy(*partition_columns)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("factory").alias("factory_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.avg(finite_or_null("measure_double")).alias("avg_double"),
            F.lit(exported.layout.file_columns).alias("file_columns"),
            F.count_distinct("file").alias("file_count"),
        )
    )


def shopping_load_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the shopping files into a wide table, export the last two days, and read the export back."""
    lines = read_table(spark, sf_dir, "shopping_lines", fan_out=True)
    prefix = storage.work_folder(spark, "export")
    exported = modes.unload(
        new_database(spark), "shopping", prefix, now(spark), lines
    ).export
    names = ("shop", "customer", "action", "search", "item")
    text_columns = [
        multi_measure_csv.get_text_value(name).alias(name) for name in names
    ]
    amount = multi_measure_csv.number_value().alias("amount")
    return unpivot_pairs(exported.read(), "texts").select(
        "file_id", "line_no", "time", *text_columns, amount
    )


def export_series_results(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each factory's series of 30-second means as CSV and Parquet, and read both exports back."""
    bins = binning.binned_means(recent_still_water(spark, sf_dir), FACTORY, MEAN_BIN)
    series = bins.groupBy("factory").agg(
        create_time_series(F.col("time"), F.col("value")).alias("series")
    )
    output_dir = storage.work_folder(spark, "export")

    def export_and_read_back(file_format: str) -> DataFrame:
        df = export(series, f"{output_dir}/{file_format}", file_format, "gzip").read()
        return df.select(F.lit(file_format).alias("file_format"), "*")

    with storage.cached(series):
        combined = reduce(DataFrame.union, map(export_and_read_back, FORMATS))
    return combined.withColumn("point_count", F.size("series").cast("long"))


def export_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the files in each stored export's manifest, along with their columns."""
    return (
        ExportStore.open(spark, sf_dir)
        .entries()
        .select("export_id", "file_no", "url", "file_count", "file_columns")
    )


def export_read_back(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read all records from the stored exports, recording read failures in a problems table."""
    store = ExportStore.open(spark, sf_dir)
    restore.report_problems(store, new_table(spark, "problems"))
    return store.records().drop("exported_at")


def export_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the files, unreadable files and rows in each stored export."""
    return ExportStore.open(spark, sf_dir).row_counts()


def export_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the raw fields of nine records from each stored export, skipping the first record."""
    return ExportStore.open(spark, sf_dir).preview(limit=9, offset=1)


def export_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check the object store against the manifests for missing, corrupt and orphaned files."""
    return ExportStore.open(spark, sf_dir).audit()


def restore_from_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore expired history from overlapping exports, deduplicating the records."""
    table = new_table(spark, "restored", "time")
    holdings = new_table(spark, "holdings", "time")
    restore.restore(
        ExportStore.open(spark, sf_dir), table, holdings, new_table(spark, "problems")
    )
    return table.read()
