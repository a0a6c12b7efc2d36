"""Streaming jobs backfilled from the raw tables in micro-batches. Each returns its stored output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numbers import finite_or_null
from tidewell.functions.values import infer_type_tag
from tidewell.operators.columns import unpivot_pairs
from tidewell.plans.loading import REQUEST_COLUMNS
from tidewell.sources import storage
from tidewell.sources.dataset import read_table, table_path
from tidewell.streaming import monitors, tables
from tidewell.streaming.job import StreamJob

_DOUBLE_READING_COLUMNS = ("factory", "measure_name", "time", "measure_double")


def _run_backfill(
    job_cls: type[StreamJob],
    spark: SparkSession,
    sf_dir: str,
    table: str,
    *columns: str
) -> DataFrame:
    """Stream all rows of a raw table through a new job. Pass ``columns`` to read only those the job needs."""
    schema = read_table(spark, sf_dir, table).select(list(columns) or "*").schema
    return job_cls(spark, storage.work_folder(spark, "stream")).backfill(
        table_path(sf_dir, table), schema
    )


def stream_ingest_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the single-measure files as a stream, and summarise the table per file, measure and type."""
    return (
        _run_backfill(tables.CsvLoad, spark, sf_dir, "measure_lines")
        .groupBy("file_id", "measure_name", infer_type_tag().alias("measure_type"))
        .agg(
            F.count("*").alias("record_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.avg("measure_double").alias("avg_double"),
        )
    )


def stream_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert a stream of versioned corrections and return the final table, which is independent of arrival order."""
    return _run_backfill(tables.CorrectionUpsert, spark, sf_dir, "corrections").select(
        "province",
        "region",
        "factory",
        "measure_name",
        "time",
        "version",
        "measure_double",
        "correction_id",
    )


def stream_write_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate and cast a stream of raw write requests, upsert them by version, and return the final table."""
    return unpivot_pairs(
        _run_backfill(tables.RequestUpsert, spark, sf_dir, "write_requests")
    ).select(*REQUEST_COLUMNS)


def stream_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export deduplicated readings as a stream, and summarise the files per day and measure."""
    return (
        _run_backfill(tables.DailyExport, spark, sf_dir, "readings")
        .groupBy("event_date", "measure_name")
        .agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.avg(finite_or_null("measure_double")).alias("avg_double"),
            F.sum(F.zeroifnull(F.length("measure_varchar"))).alias("text_length"),
        )
    )


def stream_latest_reading(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain a table of the latest reading per factory and measure."""
    return _run_backfill(tables.LatestReadings, spark, sf_dir, "readings")


def stream_binned_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 30-second still-water means, dropping duplicates and rows more than ten minutes late."""
    return _run_backfill(
        monitors.BinnedAverages,
        spark,
        sf_dir,
        "readings",
        *_DOUBLE_READING_COLUMNS,
        "reading_id",
        "arrived_at"
    )


def stream_binned_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute still-water means and percentiles in 15-second bins, updating them as late rows arrive."""
    return _run_backfill(
        monitors.BinnedPercentiles,
        spark,
        sf_dir,
        "readings",
        *_DOUBLE_READING_COLUMNS,
        "province",
        "region"
    )


def stream_above_fleet_average(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track factories more than 10% above the fleet average, in two-hour windows that slide every 30 minutes."""
    return _run_backfill(
        monitors.AboveFleet, spark, sf_dir, "readings", *_DOUBLE_READING_COLUMNS
    )


def stream_gapfill_locf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resample each factory's still-water readings to a 15-second grid, forward-filling for up to two minutes."""
    return _run_backfill(
        monitors.RegularFeed, spark, sf_dir, "readings", *_DOUBLE_READING_COLUMNS
    )


def stream_threshold_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise an alert when a factory's 30-second mean exceeds 70, and clear it when the mean drops to 70 or below."""
    return _run_backfill(
        monitors.ThresholdAlerts, spark, sf_dir, "readings", *_DOUBLE_READING_COLUMNS
    )


def stream_reporting_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize readings to show when each factory was online, splitting on gaps longer than five minutes."""
    return _run_backfill(
        monitors.ReportingSessions, spark, sf_dir, "readings", "factory", "time"
    )
