"""Table maintenance: versioned upserts, compaction, retention and archiving."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.analyses import LOCATION, MEAN_BIN
from tidewell.functions.numbers import finite_or_null
from tidewell.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_lit,
    to_micros,
    micros_between,
    utc_date,
)
from tidewell.functions.values import VALUE_COLUMNS
from tidewell.jobs import retention, upsert
from tidewell.jobs.retention import Retention
from tidewell.operators import versions
from tidewell.operators.columns import unpivot_pairs
from tidewell.operators.versions import CORRECTION_RULES
from tidewell.plans.common import new_table, now, readings, write_and_read_back
from tidewell.plans.loading import REQUEST_COLUMNS
from tidewell.session import run_concurrently
from tidewell.sources import storage, write_requests
from tidewell.sources.dataset import read_table
from tidewell.sources.table import Batch, Table

# Maps each measure reported by factories to its value column.
FACTORY_MEASURES = {
    "still_water": "measure_double",
    "sparkling_water": "measure_double",
    "power_kw": "measure_double",
    "bottles_total": "measure_bigint",
    "line_status": "measure_varchar",
    "operator_note": "measure_varchar",
    "valve_open": "measure_boolean",
}


def _read_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "corrections")


def _create_record_table(spark: SparkSession, sf_dir: str) -> Table:
    table = new_table(spark, "records", "time")
    upsert.upsert_records(readings(spark, sf_dir), table)
    return table


def _get_correction_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    corrections = _read_corrections(spark, sf_dir)
    matched_readings = versions.filter_by_write_keys(
        readings(spark, sf_dir), corrections, CORRECTION_RULES.identity
    )
    return upsert.resolve_corrections(
        versions.deduplicate_readings(matched_readings), corrections
    )


def write_records_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert write requests in two batches, the backlog and then the last hour, and return the table contents."""
    requests = read_table(spark, sf_dir, "write_requests")
    table = new_table(spark, "records", "time")
    quarantine = new_table(spark, "quarantine")
    rejects = new_table(spark, "rejects")
    is_backlog = F.col("sent_at") < timestamp_lit(now(spark) - HOUR)
    for batch_number, batch_filter in enumerate([is_backlog, ~is_backlog]):
        upsert.apply_requests(
            requests.filter(batch_filter),
            table,
            quarantine,
            rejects,
            Batch("requests", batch_number),
        )
    return unpivot_pairs(table.read()).select(*REQUEST_COLUMNS)


def rejected_request_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid write request records rejected for a stale or conflicting version, with the existing version."""
    records = write_requests.parse(read_table(spark, sf_dir, "write_requests")).records
    records = storage.materialize(
        records.withColumn("dimensions", F.sort_array("dimensions"))
    )
    rules = versions.WriteRules(
        ["time", "measure_name", "dimensions"], VALUE_COLUMNS, write_requests.SEND_ORDER
    )
    rejected = versions.refused(
        versions.resolve_write_outcomes(
            storage.create_empty_df(spark, records.schema), records, rules
        )
    )
    return rejected.select("request_id", "record_index", "reason", "existing_version")


def upsert_versioned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert corrections and return the table contents. Only a higher version overwrites an existing record."""
    table = _create_record_table(spark, sf_dir)
    upsert.apply_corrections(
        _read_corrections(spark, sf_dir),
        table,
        new_table(spark, "rejects"),
        Batch("corrections"),
    )
    return table.read().select(*upsert.RECORD_COLUMNS)


def write_idempotent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all corrections twice to simulate a lost acknowledgement, and count outcomes per pass and measure."""
    table = _create_record_table(spark, sf_dir)
    rejects = new_table(spark, "rejects")
    accepted_outcomes = ("inserted", "updated", "unchanged")

    def run_pass(pass_no: int) -> DataFrame:
        outcomes = upsert.apply_corrections(
            _read_corrections(spark, sf_dir),
            table,
            rejects,
            Batch("corrections", pass_no),
        )
        stored = table.read().select("measure_name", F.lit("stored").alias("outcome"))
        return (
            outcomes.select(*stored.columns)
            .union(stored)
            .withColumn("pass_no", F.lit(pass_no))
        )

    return (
        reduce(DataFrame.union, [run_pass(1), run_pass(2)])
        .groupBy("pass_no", "measure_name")
        .agg(
            *[
                F.count_if(F.col("outcome") == outcome).alias(outcome)
                for outcome in accepted_outcomes
            ],
            F.count_if(~F.col("outcome").isin("stored", *accepted_outcomes)).alias(
                "rejected"
            ),
            F.count_if(F.col("outcome") == "stored").alias("table_rows"),
        )
        .filter(F.greatest("rejected", *accepted_outcomes) > 0)
    )


def rejected_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each rejected correction with its rejection reason and the existing version."""
    rejects = write_and_read_back(
        versions.refused(_get_correction_outcomes(spark, sf_dir)), "rejects"
    )
    return rejects.select("correction_id", "reason", "existing_version")


def upsert_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the audit trail of corrected records, with the value and validity interval of each version."""
    history = versions.build_version_history(
        _get_correction_outcomes(spark, sf_dir), CORRECTION_RULES
    )
    return history.select(
        *LOCATION,
        "measure_name",
        "time",
        "version",
        "measure_double",
        "valid_from",
        "valid_to",
    )


def upsert_refresh_bins(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally refresh a table of 30-second means, recomputing only the bins affected by corrections."""
    table = _create_record_table(spark, sf_dir)
    bins = new_table(spark, "bins", "binned_timestamp")
    uncorrected = table.read()
    corrections = _read_corrections(spark, sf_dir)
    run_concurrently(
        spark,
        lambda: upsert.write_bins(uncorrected, bins, MEAN_BIN),
        lambda: upsert.apply_corrections(
            corrections, table, new_table(spark, "rejects"), Batch("corrections")
        ),
    )
    upsert.refresh_bins(corrections, table, bins, MEAN_BIN)
    return bins.read()


def compact_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a compacted copy of the raw readings, dropping duplicates from retries and superseded versions."""
    return write_and_read_back(
        versions.compact(readings(spark, sf_dir)), "compacted", "time"
    )


def single_to_multi_measure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write readings in wide format, with one row per location and timestamp and one column per measure."""
    return write_and_read_back(
        versions.to_multi_measure(readings(spark, sf_dir), LOCATION, FACTORY_MEASURES),
        "wide",
        "time",
    )


def apply_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the retention policy (24 hours hot, 7 days total) and return the retained readings with their tier."""
    readings_df = readings(spark, sf_dir)
    table = new_table(spark, "readings", "time")
    table.create(readings_df.schema, Retention().as_properties())
    table.append(readings_df)
    retention.expire(table, now(spark))
    return table.read().withColumn("tier", Retention.of(table).tier(now(spark)))


def retention_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build hourly rollups of readings aged out of the hot tier, preserving history beyond the retention period."""
    table = new_table(spark, "history", "hour_start")
    history = retention.roll_up(readings(spark, sf_dir), table, now(spark), Retention())
    metric_columns = ["row_count", "value_count", "avg_value", "min_value", "max_value"]
    return history.select(
        "factory", "measure_name", "hour_start", "tier", *metric_columns
    )


def correct_archive_expire(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run nightly maintenance, then count records per tier and measure across the table and the archive."""
    table = _create_record_table(spark, sf_dir)
    archive_path = storage.work_folder(spark, "archive")
    table.set_properties(Retention().as_properties())
    rejects = new_table(spark, "rejects")
    ledger = new_table(spark, "ledger")
    retention.run_nightly_maintenance(
        _read_corrections(spark, sf_dir),
        table,
        rejects,
        ledger,
        archive_path,
        now(spark),
    )
    return (
        table.read()
        .withColumn("tier", Retention.of(table).tier(now(spark)))
        .unionByName(
            retention.read_archive(table, archive_path).withColumn(
                "tier", F.lit("archived")
            )
        )
        .groupBy("tier", "measure_name")
        .agg(
            F.count("*").alias("record_count"),
            F.count("correction_id").alias("corrected_count"),
            F.avg(finite_or_null("measure_double")).alias("avg_double"),
        )
    )


def late_arrival_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records that arrived early, late, or too late for the hot tier, per factory and arrival date."""
    delay_micros = micros_between("time", "arrived_at")
    return (
        readings(spark, sf_dir)
        .select("reading_id", "factory", "time", "arrived_at")
        .distinct()
        .groupBy("factory", utc_date("arrived_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(delay_micros < 0).alias("early_count"),
            F.count_if(delay_micros > to_micros(10 * MINUTE)).alias("late_count"),
            F.count_if(delay_micros > to_micros(DAY)).alias("past_hot_count"),
            (F.max(delay_micros) / 1e6).alias("max_delay_seconds"),
        )
    )
