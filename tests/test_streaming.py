"""Tests that streaming jobs match the batch result regardless of input order, batching and restarts."""

import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_rows,
    at,
    read_raw_rows,
    run_sql,
    stop_before_publishing,
)
from tidewell.plans import loading_sql, streams_sql
from tidewell.plans.common_sql import STILL_WATER
from tidewell.sources.dataset import SCHEMAS
from tidewell.sources.table import Batch
from tidewell.streaming import monitors, tables

LOADED_LINES_SQL = (
    f"SELECT * EXCLUDE (dimensions) FROM ({loading_sql.INGEST_CSV_SINGLE})"
)
MERGED_REQUESTS_SQL = (
    f"SELECT * EXCLUDE (dimensions) FROM ({streams_sql.STREAM_WRITE_REQUESTS})"
)
LATE_ROWS_SQL = f"SELECT DISTINCT reading_id, value FROM {STILL_WATER} WHERE arrived_at > time + INTERVAL 10 MINUTES"
BAD_CORRECTIONS_SQL = (
    "SELECT correction_id FROM corrections WHERE isfinite(measure_double) IS NOT TRUE"
)

# Job class -> (input source, last output published in a batch, expected result SQL, expected SQL per side table).
JOBS = {
    tables.CsvLoad: (
        "measure_lines",
        "records",
        LOADED_LINES_SQL,
        {"quarantine": loading_sql.INGEST_CSV_SINGLE_REJECTS},
    ),
    tables.RequestUpsert: ("write_requests", "records", MERGED_REQUESTS_SQL, {}),
    tables.CorrectionUpsert: (
        "corrections",
        "records",
        streams_sql.STREAM_UPSERT,
        {"quarantine": BAD_CORRECTIONS_SQL},
    ),
    tables.DailyExport: ("readings", "export", "SELECT DISTINCT * FROM readings", {}),
    tables.LatestReadings: (
        "readings",
        "latest",
        streams_sql.STREAM_LATEST_READING,
        {},
    ),
    monitors.BinnedAverages: (
        "readings",
        "bins",
        streams_sql.STREAM_BINNED_AVERAGE,
        {"late": LATE_ROWS_SQL},
    ),
    monitors.BinnedPercentiles: (
        "readings",
        "bins/changes",
        streams_sql.STREAM_BINNED_PERCENTILES,
        {},
    ),
    monitors.AboveFleet: (
        "readings",
        "above",
        streams_sql.STREAM_ABOVE_FLEET_AVERAGE,
        {},
    ),
    monitors.RegularFeed: ("readings", "feed", streams_sql.STREAM_GAPFILL_LOCF, {}),
    monitors.ThresholdAlerts: (
        "readings",
        "alerts",
        streams_sql.STREAM_THRESHOLD_ALERTS,
        {},
    ),
    monitors.ReportingSessions: (
        "readings",
        "sessions/changes",
        streams_sql.STREAM_REPORTING_SESSIONS,
        {},
    ),
}


class StreamHarness:
    """Write input files to a landing directory and restart the streaming job for each one."""

    def __init__(self, spark, folder, job_type, source="readings"):
        self.spark = spark
        self.folder = folder
        self.job_type = job_type
        self.source = source
        self.landing = folder / "landing"
        self.landing.mkdir()

    def job(self, **settings):
        job_dir = str(self.folder / "job")
        return self.job_type(
            self.spark,
            job_dir,
            consolidate_every=1,
            reader_grace=timedelta(0),
            **settings,
        )

    def deliver(self, rows, job=None):
        pq.write_table(
            make_arrow_table(self.source, rows),
            self.landing / f"{len(list(self.landing.iterdir()))}.parquet",
        )
        stream_df = self.spark.readStream.schema(SCHEMAS[self.source]).parquet(
            str(self.landing)
        )
        return (job or self.job()).drain(stream_df)


def crash_before_commit(job):
    """Patch the job to fail after writing a micro-batch but before Spark commits it to the checkpoint."""
    original_store = job.store

    def store_and_fail(df, batch):
        original_store(df, batch)
        raise RuntimeError("killed")

    job.store = store_and_fail
    return job


@pytest.mark.parametrize("job_type", JOBS)
def test_out_of_order_input_and_restarts_do_not_change_result(
    spark, awkward_dir, tmp_path, job_type
):
    source, last_output, result_sql, side_tables = JOBS[job_type]
    rows = read_raw_rows(awkward_dir, source)
    random.Random(1).shuffle(rows)
    harness = StreamHarness(spark, tmp_path, job_type, source)
    harness.deliver(rows[0::3])
    with stop_before_publishing(f"/job/{last_output}/", raises=StreamingQueryException):
        harness.deliver(rows[1::3])
    with pytest.raises(StreamingQueryException, match="killed"):
        harness.deliver([], crash_before_commit(harness.job()))
    outputs_by_sql = {result_sql: harness.deliver(rows[2::3])}
    outputs_by_sql |= {
        statement: getattr(harness.job(), name).read()
        for name, statement in side_tables.items()
    }
    for statement, actual_df in outputs_by_sql.items():
        expected = run_sql(statement, awkward_dir)
        assert_rows(actual_df.select(*expected.column_names), expected)


def water(*points):
    return [
        {
            "factory": "a",
            "measure_name": "still_water",
            "time": at(t),
            "measure_double": v,
        }
        for t, v in points
    ]


def test_late_rows_add_and_retract_alerts(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.ThresholdAlerts)
    first_alert = ("a", at(0), "raised", 80.0)
    assert_rows(
        harness.deliver(water((0, 80.0), (60, 90.0), (120, 70.0))),
        [first_alert, ("a", at(120), "cleared", 70.0)],
    )
    assert_rows(harness.deliver(water((121, 90.0))), [first_alert])
    assert_rows(harness.deliver([]), [first_alert])
    assert_rows(
        harness.deliver(water((30, 1.0))),
        [first_alert, ("a", at(30), "cleared", 1.0), ("a", at(60), "raised", 90.0)],
    )


def test_late_row_merges_two_sessions(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.ReportingSessions)
    assert (
        harness.deliver(water((-300, 1.0), (300, 1.0), (600.000001, 1.0))).count() == 3
    )
    last_session = ("a", at(600.000001), at(600.000001), 1)
    assert_rows(
        harness.deliver(water((0, 1.0))), [("a", at(-300), at(300), 3), last_session]
    )


@pytest.mark.parametrize(
    "job_type", [tables.DailyExport, monitors.BinnedAverages, monitors.RegularFeed]
)
def test_arbitrarily_late_rows_are_processed_without_state_store(
    spark, tmp_path, job_type
):
    def make_readings(hour):
        [row] = water((3600 * hour, 90.0))
        return [
            {
                **row,
                "arrived_at": row["time"],
                "factory": f"a{hour}",
                "reading_id": hour,
            }
        ]

    harness = StreamHarness(spark, tmp_path, job_type)
    harness.deliver(make_readings(10_000))
    (_, first_count), (_, second_count) = (
        harness.deliver(make_readings(10_000) + make_readings(10))
        .groupBy("factory")
        .count()
        .collect()
    )
    assert (
        first_count == second_count
        and not (tmp_path / "job" / "checkpoint" / "state").exists()
    )


def test_late_row_retracts_alert_in_bin_days_later(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, monitors.ThresholdAlerts)
    assert_rows(
        harness.deliver(water((0, 1.0), (900_000, 90.0))),
        [("a", at(900_000), "raised", 90.0)],
    )
    assert_rows(
        harness.deliver(water((300_000, 80.0))), [("a", at(300_000), "raised", 80.0)]
    )


def test_job_fails_when_tables_exist_without_checkpoint(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, tables.CorrectionUpsert, "corrections")
    harness.job().quarantine.append(spark.range(1), Batch("stream"))
    with pytest.raises(FileNotFoundError, match="checkpoint"):
        harness.deliver([])


@pytest.mark.parametrize("files", [1, 4])
def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, awkward_dir, tmp_path, files
):
    readings_df = spark.read.parquet(f"{awkward_dir}/readings.parquet")
    table_path = str(tmp_path / "table")
    readings_df.repartition(files).write.parquet(table_path)
    for _ in range(2):
        sessions_df = monitors.ReportingSessions(spark, str(tmp_path)).backfill(
            table_path, readings_df.schema, batches=2
        )
    assert_rows(
        sessions_df, run_sql(streams_sql.STREAM_REPORTING_SESSIONS, awkward_dir)
    )
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]"))) == 2
    assert (tmp_path / "backfill.txt").exists() == (files == 1)
