"""Multi-run table workflows: multiple writers, restore from an export, SQL queries and nightly maintenance."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import DAY
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.jobs import modes, restore, upsert
from tidewell.jobs.history import ManagedTable
from tidewell.operators.columns import unpivot_pairs
from tidewell.operators.keyed import first_per_key
from tidewell.operators.versions import CORRECTION_RULES
from tidewell.plans.common import DATABASE, now, readings
from tidewell.session import run_concurrently
from tidewell.sources import storage
from tidewell.sources.catalog import Database
from tidewell.sources.dataset import read_table
from tidewell.sources.exports import Export
from tidewell.sources.table import Batch


def _make_database_opener(spark: SparkSession) -> Callable[[], Database]:
    """Return a callable that reopens the same new database on each call, simulating separate runs."""
    return partial(Database, spark, storage.work_folder(spark, "warehouse"), DATABASE)


def _read_valid_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return upsert.split_corrections(read_table(spark, sf_dir, "corrections"))[0]


def compact_load_correct(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the raw readings, CSV records and corrections into one table, and return its contents."""
    open_database = _make_database_opener(spark)
    lines = read_table(spark, sf_dir, "measure_lines")
    corrections = read_table(spark, sf_dir, "corrections")
    quarantine = open_database().table("records_quarantine")
    rejects = open_database().table("records_rejects")
    upsert.upsert_records(
        readings(spark, sf_dir),
        open_database().table("records", "time"),
        Batch("readings"),
    )
    upsert.apply_lines(
        lines, open_database().table("records"), quarantine, rejects, Batch("lines")
    )
    upsert.apply_corrections(
        corrections, open_database().table("records"), rejects, Batch("corrections")
    )
    stored_df = unpivot_pairs(open_database().table("records").read())
    return stored_df.select(
        "dimensions", "measure_name", "time", "version", *VALUE_COLUMNS
    )


def unload_restore_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export two days of one table, restore them into a table holding corrections, and return the merged records."""
    database = _make_database_opener(spark)()
    corrections = _read_valid_corrections(spark, sf_dir)
    source_table = database.table("old", "time")
    target_table = database.table("live", "time")
    run_concurrently(
        spark,
        lambda: upsert.upsert_records(readings(spark, sf_dir), source_table),
        lambda: upsert.upsert_by_version(
            corrections, target_table, CORRECTION_RULES.order
        ),
    )
    export = modes.unload(
        database, "old", storage.work_folder(spark, "export"), now(spark)
    ).export
    restore.restore_export(
        Export.described_by(spark, *export.description_paths),
        target_table,
        database.table("problems"),
    )
    return target_table.read().select(
        *upsert.RECORD_COLUMNS, F.col("restored").eqNullSafe(True).alias("restored")
    )


def run_sql_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export and summarise the results of three SQL queries on a table, applying corrections after the first."""
    open_database = _make_database_opener(spark)
    output_dir = storage.work_folder(spark, "results")
    upsert.upsert_records(
        readings(spark, sf_dir), open_database().table("queried", "time")
    )
    database = open_database()
    base_query = f"SELECT * FROM {database.register('queried')}"

    def export_and_summarize(statement_no: int, statement: str) -> DataFrame:
        export_options = {"file_format": "parquet", "compression": "zstd"}
        df = modes.unload_sql(
            database,
            statement,
            now(spark),
            f"{output_dir}/{statement_no}",
            **export_options,
        ).export.read()
        return df.groupBy(
            F.lit(statement_no).alias("statement_no"), "factory", "measure_name"
        ).agg(
            F.count("*").alias("row_count"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
            F.max("version").alias("max_version"),
            F.avg(finite_or_null("measure_double")).alias("avg_double"),
            F.lit(sorted(df.columns)).alias("result_columns"),
        )

    initial_summary = export_and_summarize(1, base_query)
    tiebreakers = CORRECTION_RULES.order
    deduped_df = first_per_key(
        _read_valid_corrections(spark, sf_dir),
        CORRECTION_RULES.identity,
        [F.desc("version"), *tiebreakers],
    )
    upsert.upsert_by_version(
        deduped_df.drop(*tiebreakers), open_database().table("queried")
    )
    two_hour_summary = export_and_summarize(
        2, f"{base_query} WHERE time > ago(INTERVAL 2 HOURS)"
    )
    two_day_summary = export_and_summarize(
        3,
        f"{base_query} WHERE time BETWEEN ago(INTERVAL 2 DAYS) AND ago(INTERVAL 0 DAYS)",
    )
    return reduce(DataFrame.union, [initial_summary, two_hour_summary, two_day_summary])


def history_across_nights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run nightly maintenance three times, the last with no input cutoff, and return the full hourly history."""
    open_database = _make_database_opener(spark)
    current_time = now(spark)
    inputs = readings(spark, sf_dir), read_table(spark, sf_dir, "corrections")
    for run_time in (current_time - 2 * DAY, current_time - DAY):
        ManagedTable(open_database(), "kept").run(
            *inputs, run_time, sent_until=run_time
        )
    ManagedTable(open_database(), "kept").run(*inputs, current_time)
    metric_columns = [
        F.col("row_count").alias("record_count"),
        "avg_value",
        "min_value",
        "max_value",
    ]
    return (
        ManagedTable(open_database(), "kept")
        .hourly(current_time)
        .select("factory", "measure_name", "hour_start", "tier", *metric_columns)
    )
