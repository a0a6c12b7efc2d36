"""Basic queries on readings: scans, filters, sorts, joins and unions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewell.analyses import LOOKBACK, MEASURE
from tidewell.functions.times import ago, bin_time, seconds_between
from tidewell.functions.values import infer_type_tag
from tidewell.jobs.modes import EXPORT_SPAN
from tidewell.operators import selection
from tidewell.operators.ordering import SLAB
from tidewell.plans.common import DATABASE, now, readings, recent_still_water
from tidewell.sources.catalog import register_files
from tidewell.sources.dataset import table_path
from tidewell.sources.export_store import RECORD_COLUMNS, ExportStore


def scan_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Register the readings in the catalog and scan the full table by its qualified name."""
    schema = readings(spark, sf_dir).schema
    return spark.table(
        register_files(
            spark, DATABASE, "readings", table_path(sf_dir, "readings"), schema
        )
    )


def limit_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest 1,000 readings with row numbers. A per-partition top-N avoids a global sort."""
    sort_order = [F.desc("time"), F.asc("reading_id")]
    latest_df = readings(spark, sf_dir).orderBy(*sort_order).limit(1000)
    return latest_df.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("row_no"), "*"
    )


def filter_measure_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last two hours of still-water readings at plant-central in time order; non-doubles are null."""
    return (
        selection.recent(readings(spark, sf_dir), LOOKBACK, now(spark))
        .filter(
            (F.col("measure_name") == MEASURE) & (F.col("factory") == "plant-central")
        )
        .select(
            "reading_id",
            "province",
            "region",
            "time",
            F.col("measure_double").alias(MEASURE),
        )
        .orderBy("time")
    )


def delivery_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's ingestion delay in seconds, using network monitoring column names."""
    return readings(spark, sf_dir).select(
        "reading_id",
        F.col("factory").alias("source"),
        F.col("time").alias("measured_at"),
        seconds_between("time", "arrived_at").alias("delay_seconds"),
    )


def values_as_doubles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each reading's type tag and double value, which is null for other types."""
    return readings(spark, sf_dir).select(
        "reading_id",
        "measure_name",
        infer_type_tag().alias("measure_type"),
        F.col("measure_double").alias("value"),
    )


def recent_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings in the analyses' two-hour lookback window (exclusive lower bound, no upper bound)."""
    return selection.recent(readings(spark, sf_dir), LOOKBACK, now(spark))


def readings_due_for_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return readings in the export window: from two days ago to now, inclusive."""
    return selection.between(
        readings(spark, sf_dir), now(spark) - EXPORT_SPAN, now(spark)
    )


def highest_readings_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sort finite readings by measure, then by descending value, to help identify spikes."""
    points = selection.points(
        readings(spark, sf_dir), ["measure_name", "reading_id", "factory"]
    )
    return points.orderBy(F.asc("measure_name"), F.desc("value"), F.asc("reading_id"))


def readings_with_time_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each recent still-water reading to its factory's first and last timestamps.

    The join key includes a time bucket to avoid skew, spreading a high-volume factory across many tasks.
    """
    points = recent_still_water(spark, sf_dir).withColumn(
        "slab", bin_time("time", SLAB)
    )
    factory_window = Window.partitionBy("factory")
    bounds = points.groupBy("factory", "slab").agg(
        F.min(F.min("time")).over(factory_window).alias("first_time"),
        F.max(F.max("time")).over(factory_window).alias("last_time"),
    )
    joined_df = points.join(bounds, ["factory", "slab"])
    return joined_df.select(
        "factory", "time", F.col("value").alias(MEASURE), "first_time", "last_time"
    )


def live_and_exported_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union the live readings with the records of all stored export files, keeping duplicates."""
    live_df = readings(spark, sf_dir).select(
        F.lit("live").alias("origin"), *RECORD_COLUMNS
    )
    exported_df = (
        ExportStore.open(spark, sf_dir)
        .records()
        .select(F.lit("export").alias("origin"), *RECORD_COLUMNS)
    )
    return live_df.unionByName(exported_df)


def reading_ages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count readings per measure and age bucket: future, under two hours, under two days, or older."""
    age_bucket = (
        F.when(F.col("time") <= ago(EXPORT_SPAN, now(spark)), "older")
        .when(F.col("time") <= ago(LOOKBACK, now(spark)), "two_days")
        .when(F.col("time") <= F.lit(now(spark)), "two_hours")
        .otherwise("future")
    )
    return (
        readings(spark, sf_dir)
        .groupBy("measure_name", age_bucket.alias("age"))
        .agg(F.count("*").alias("row_count"))
    )
