"""Tests for versioned upserts, compaction and retention, including retries after a failure."""

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    at,
    make_df,
    read_raw_rows,
    count_parquet_rows,
    run_sql,
    stop_before_publishing,
    collect_tuples,
)
from tidewell.analyses import MEAN_BIN
from tidewell.functions.times import DAY, HOUR, MINUTE, timestamp_lit
from tidewell.jobs import retention, upsert
from tidewell.jobs.history import ManagedTable
from tidewell.jobs.retention import ExpiryReport, Retention
from tidewell.operators import versions
from tidewell.plans import operating_sql, upkeep_sql
from tidewell.plans.common import NOW
from tidewell.sources.catalog import Database
from tidewell.sources.dataset import read_table
from tidewell.sources.exports import Export
from tidewell.sources.table import Batch, Table


@pytest.fixture
def readings(spark, awkward_dir):
    return read_table(spark, awkward_dir, "readings")


@pytest.fixture
def corrections(spark, awkward_dir):
    return read_table(spark, awkward_dir, "corrections")


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda name, time_column=None: Table(spark, tmp_path / name, time_column)


@pytest.fixture
def table(open_table, readings):
    table = open_table("records", "time")
    upsert.upsert_records(readings, table)
    table.set_properties(Retention().as_properties())
    return table


def test_outcomes_match_applying_corrections_sequentially(
    readings, corrections, awkward_dir
):
    def unpack_row(row):
        key = tuple(row[name] for name in versions.READING_KEY)
        return (
            key,
            1 if row["version"] is None else row["version"],
            row["measure_double"],
        )

    raw_readings = read_raw_rows(awkward_dir, "readings")
    current_by_key = {}
    expected = []
    for row in sorted(
        raw_readings,
        key=lambda r: (-unpack_row(r)[1], r["arrived_at"], r["reading_id"]),
    ):
        current_by_key.setdefault(unpack_row(row)[0], unpack_row(row)[1:])
    for row in sorted(
        read_raw_rows(awkward_dir, "corrections"),
        key=lambda r: (r["sent_at"], r["correction_id"]),
    ):
        key, version, value = unpack_row(row)
        if value is None or not math.isfinite(value):
            outcome = "bad_value"
        elif key not in current_by_key or version > current_by_key[key][0]:
            outcome = "updated" if key in current_by_key else "inserted"
            current_by_key[key] = version, value
        elif version < current_by_key[key][0]:
            outcome = "stale_version"
        else:
            outcome = (
                "unchanged" if value == current_by_key[key][1] else "version_conflict"
            )
        expected.append((row["correction_id"], outcome))

    assert len({outcome for _, outcome in expected}) == 6
    outcomes_df = upsert.resolve_corrections(
        versions.deduplicate_readings(readings), corrections
    )
    assert_rows(outcomes_df.select("correction_id", "outcome"), expected)


def test_only_higher_version_updates_record(spark, open_table):
    def send_request(request_id, version, value, dimension_names=("az", "host")):
        dimensions = [(name, "x") for name in dimension_names]
        common = {
            "dimensions": dimensions,
            "measure_type": "DOUBLE",
            "time": "1000",
            "version": version,
        }
        records = [{"measure_name": "m", "measure_value": value}]
        request_df = make_df(
            spark, "write_requests", [(request_id, at(request_id), common, records)]
        )
        table = open_table("records", "time")
        outcomes_df = upsert.apply_requests(
            request_df, table, open_table("bad"), open_table("rejects")
        )
        [(outcome,)] = collect_tuples(outcomes_df.select("outcome"))
        return outcome, sorted(
            value for (value,) in collect_tuples(table.read().select("measure_double"))
        )

    assert send_request(1, 5, "13.5") == ("inserted", [13.5])
    assert send_request(2, 5, "13.50", ("host", "az")) == ("unchanged", [13.5])
    assert send_request(3, 4, "14.5") == ("stale_version", [13.5])
    assert send_request(4, 1, "99", ("az", "host", "rack")) == ("inserted", [13.5, 99])
    assert send_request(5, 6, "14.5") == ("updated", [14.5, 99])
    assert send_request(6, 6, "15.5") == ("version_conflict", [14.5, 99])
    rejected_df = (
        open_table("rejects")
        .read()
        .select("request_id", "record_index", "reason", "existing_version")
    )
    assert_rows(
        rejected_df, [(3, 0, "stale_version", 5), (6, 0, "version_conflict", 6)]
    )


@pytest.mark.parametrize("stopped_at", ["rejects", "records"])
def test_consecutive_batches_recover_from_failed_commit(
    open_table, table, corrections, awkward_dir, stopped_at
):
    def apply_batch(batch_number):
        batch_df = corrections.filter(
            (F.col("sent_at") >= timestamp_lit(NOW + 2 * MINUTE)).cast("int")
            == batch_number
        )
        upsert.apply_corrections(
            batch_df,
            open_table("records"),
            open_table("rejects"),
            Batch("sender", batch_number),
        )

    apply_batch(0)
    with stop_before_publishing(f"{stopped_at}/versions"):
        apply_batch(1)
    apply_batch(1)
    stored_df = open_table("records").read().select(*upsert.RECORD_COLUMNS)
    assert_rows(stored_df, run_sql(upkeep_sql.UPSERT_VERSIONED, awkward_dir))
    rejected_df = (
        open_table("rejects")
        .read()
        .select("correction_id", "reason", "existing_version")
    )
    assert_rows(rejected_df, run_sql(upkeep_sql.REJECTED_RECORDS, awkward_dir))


def test_corrections_and_bin_refresh_are_idempotent(
    open_table, table, corrections, awkward_dir
):
    bins = open_table("bins", "binned_timestamp")
    folders = []
    upsert.write_bins(table.read(), bins, MEAN_BIN)
    for _ in range(2):
        upsert.apply_corrections(corrections, table, open_table("rejects"))
        upsert.refresh_bins(corrections, table, bins, MEAN_BIN)
        folders.append(table.folders)
    assert folders[0] == folders[1]
    assert_rows(bins.read(), run_sql(upkeep_sql.UPSERT_REFRESH_BINS, awkward_dir))


def test_correction_does_not_update_records_with_extra_dimensions(spark, open_table):
    base_dimensions = [("province", "p"), ("region", "r"), ("factory", "f")]
    record = {
        "measure_name": "m",
        "measure_value": "1",
        "measure_type": "DOUBLE",
        "time": "1704067200000",
    }
    records = [
        {**record, "dimensions": [*base_dimensions, ("line", line)]}
        for line in ("L1", "L2", "L3")
    ]
    table = open_table("records", "time")
    rejects = open_table("rejects")
    request_df = make_df(spark, "write_requests", [(1, at(0), None, records)])
    upsert.apply_requests(request_df, table, open_table("bad"), rejects)
    for version in (2, 3):
        correction = (
            version,
            at(9),
            "p",
            "r",
            "f",
            "m",
            at(0),
            float(version),
            version,
        )
        upsert.apply_corrections(
            make_df(spark, "corrections", [correction]), table, rejects
        )
    assert_rows(
        table.read().select("line", "measure_double"),
        [("L1", 1.0), ("L2", 1.0), ("L3", 1.0), (None, 3.0)],
    )


def test_one_correction_per_day_writes_one_row_per_day(spark, open_table, tmp_path):
    rows = [(0, "p", "r", "f", "m", at(hour * 3600), 1.0) for hour in range(240)]
    table = open_table("records", "time")
    bins = open_table("bins", "binned_timestamp")
    upsert.upsert_records(make_df(spark, "readings", rows), table)
    upsert.write_bins(table.read(), bins, MEAN_BIN)
    corrections = make_df(
        spark,
        "corrections",
        [(day, at(0), *rows[24 * day][1:6], 2.0, 2) for day in range(10)],
    )
    upsert.apply_corrections(corrections, table, open_table("rejects"))
    upsert.refresh_bins(corrections, table, bins, MEAN_BIN)
    assert (
        count_parquet_rows(tmp_path / "records")
        == count_parquet_rows(tmp_path / "bins")
        == 240 + 10
    )
    assert collect_tuples(table.read().agg(F.count("*"), F.sum("measure_double"))) == [
        (240, 250.0)
    ]


def test_recompaction_preserves_records(readings):
    compacted_df = versions.compact(readings)
    assert collect_tuples(compacted_df.agg(F.sum("copies"))) == [(readings.count(),)]
    assert_rows(
        versions.compact(compacted_df).select(*readings.columns),
        versions.deduplicate_readings(readings),
    )


def test_expiry_uses_table_retention_policy_and_frees_storage(
    spark, open_table, tmp_path
):
    ages = [-HOUR, DAY, DAY + MINUTE, 7 * DAY, 7 * DAY + MINUTE, 9 * DAY]
    df = make_df(spark, "time timestamp", [(NOW - age,) for age in ages])
    table = open_table("aged", "time")
    table.create(df.schema, Retention().as_properties())
    table.append(df)
    assert retention.expire(table, NOW) == ExpiryReport(hot=2, cold=2, expired=2)
    assert spark.read.parquet(str(tmp_path / "aged" / "data")).count() == 4
    assert retention.expire(table, NOW) == ExpiryReport(hot=2, cold=2, expired=0)

    table.set_properties(Retention(hot_hours=1, cold_days=1).as_properties())
    with stop_before_publishing("versions"):
        retention.expire(open_table("aged"), NOW)
    assert retention.expire(open_table("aged"), NOW) == ExpiryReport(
        hot=1, cold=1, expired=2
    )
    assert_rows(open_table("aged").read(), [(NOW + HOUR,), (NOW - DAY,)])
    assert count_parquet_rows(tmp_path) == 2


def test_rollup_is_idempotent_and_preserves_history_after_expiry(
    open_table, readings, awkward_dir
):
    history = open_table("history", "hour_start")
    expected = run_sql(upkeep_sql.RETENTION_ROLLUP, awkward_dir)
    retained_df = readings.filter(F.col("time") > timestamp_lit(NOW - 7 * DAY))
    partial_input = (retained_df, NOW - 7 * DAY + MINUTE)
    full_input = (readings, None)
    for df, complete_from in (partial_input, full_input, full_input, partial_input):
        rollup_df = retention.roll_up(df, history, NOW, Retention(), complete_from)
    assert_rows(rollup_df.select(*expected.column_names), expected)


def test_rollup_rerun_overwrites_cold_hour_when_row_count_drops(spark, open_table):
    def roll_up(*values):
        rows = [
            (0, "p", "r", factory, "m", NOW - 2 * DAY, value)
            for factory, value in values
        ]
        history = open_table("history", "hour_start")
        rollup_df = retention.roll_up(
            make_df(spark, "readings", rows), history, NOW, Retention(), NOW - 7 * DAY
        )
        return rollup_df.select("factory", "row_count", "avg_value")

    roll_up(("a", 999.0), ("a", 999.0), ("mistake", 1.0))
    assert_rows(roll_up(("a", 50.0)), [("a", 1, 50.0)])


def test_retried_nightly_runs_produce_same_history(
    spark, readings, corrections, awkward_dir, tmp_path
):
    def open_managed_table():
        return ManagedTable(Database(spark, tmp_path, "nights"), "kept")

    def read_rejects():
        return (
            open_managed_table()
            .database.table("kept_rejects")
            .read()
            .filter("correction_id IS NOT NULL")
        )

    runs = [(NOW - 2 * DAY, NOW - 2 * DAY), (NOW - DAY, NOW - DAY), (NOW, None)]
    for run_args, fail_at in zip(
        runs,
        [
            ("readings_ledger/versions", 1),
            ("history/versions", 0),
            ("kept/versions", 1),
        ],
    ):
        with stop_before_publishing(*fail_at):
            open_managed_table().run(readings, corrections, *run_args)
        assert (
            open_managed_table().run(readings, corrections, *run_args).not_freed == ()
        )
    expected = run_sql(operating_sql.HISTORY_ACROSS_NIGHTS, awkward_dir)
    hourly_df = (
        open_managed_table().hourly(NOW).withColumnRenamed("row_count", "record_count")
    )
    assert_rows(hourly_df.select(*expected.column_names), expected)
    assert (
        0
        < read_rejects().count()
        == read_rejects().select("correction_id").distinct().count()
    )


@pytest.mark.parametrize(
    ("step", "after"),
    [("records/versions", 0), ("manifest", 0), ("records/versions", 2)],
)
def test_nightly_retry_has_no_data_loss_or_duplicates(
    open_table, table, corrections, awkward_dir, tmp_path, step, after
):
    archive = str(tmp_path / "archive")

    def run_nightly(now):
        return retention.run_nightly_maintenance(
            corrections,
            *map(open_table, ("records", "rejects", "ledger")),
            archive,
            now,
        )

    with stop_before_publishing(step, after):
        run_nightly(NOW)
    assert run_nightly(NOW) > 0 and run_nightly(NOW) == 0 and run_nightly(NOW + DAY) > 0
    combined_df = (
        open_table("records")
        .read()
        .unionByName(retention.read_archive(open_table("records"), archive))
    )
    assert_rows(
        combined_df.select(*upsert.RECORD_COLUMNS),
        run_sql(upkeep_sql.UPSERT_VERSIONED, awkward_dir),
    )


@pytest.mark.parametrize("ages", [[9 * DAY], [9 * DAY, 7 * DAY]])
def test_recompacting_log_does_not_reinsert_archived_records(
    spark, open_table, tmp_path, ages
):
    log_df = make_df(
        spark, "readings", [(0, "p", "r", "f", "m", NOW - age, 1.0) for age in ages]
    )
    table = open_table("records", "time")
    archive = str(tmp_path / "archive")
    upsert.upsert_records(log_df, table)
    table.set_properties(Retention().as_properties())
    assert retention.archive_expired(table, archive, NOW) == 1

    at_cutoff_df = make_df(
        spark, "readings", [(1, "p", "r", "late", "m", NOW - 7 * DAY, 1.0)]
    )
    assert upsert.upsert_records(log_df.union(at_cutoff_df), table) == 1
    assert retention.archive_expired(table, archive, NOW) == 0


def test_corrections_with_null_timestamps_are_rejected_once_without_blocking_others(
    spark, open_table, tmp_path
):
    def write_corrections(*entries):
        rows = [
            (number, sent_at, "p", "r", "f", "m", time, float(number), number)
            for number, sent_at, time in entries
        ]
        make_df(spark, "corrections", rows).coalesce(1).write.parquet(
            str(tmp_path / "landed"), mode="append"
        )

    write_corrections((1, NOW, NOW), (2, None, NOW), (3, NOW, None))
    write_corrections((4, None, None))
    table = open_table("records", "time")
    rejects = open_table("rejects")
    ledger = open_table("ledger")
    input_df = spark.read.parquet(str(tmp_path / "landed"))
    table.create(input_df.schema, Retention().as_properties())
    for _ in range(2):
        retention.run_nightly_maintenance(
            input_df, table, rejects, ledger, str(tmp_path / "archive"), NOW
        )
    assert_rows(table.read().select("correction_id"), [(1,)])
    assert_rows(
        rejects.read().select("correction_id", "reason"),
        [(number, "missing_time") for number in (2, 3, 4)],
    )


def test_correction_with_null_sent_at_reports_missing_time(spark, open_table):
    invalid_df = make_df(
        spark, "corrections", [(1, None, "p", "r", "f", "m", NOW, 1.0)]
    )
    outcomes_df = upsert.apply_corrections(
        invalid_df, open_table("records", "time"), open_table("rejects")
    )
    assert_rows(outcomes_df.select("outcome"), [("missing_time",)])


def test_no_rows_are_deleted_if_archive_verification_fails(
    table, tmp_path, monkeypatch
):
    original_read = Export.read
    version = table.version
    monkeypatch.setattr(
        Export,
        "read",
        lambda export: original_read(export).withColumn("factory", F.lit("garbled")),
    )
    with pytest.raises(OSError, match="does not read back"):
        retention.archive_expired(table, str(tmp_path / "archive"), NOW)
    assert table.version == version
