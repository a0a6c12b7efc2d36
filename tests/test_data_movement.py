"""Jobs shuffle only the rows that they need to compare."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    START,
    assert_rows,
    at,
    make_df,
    count_shuffled_rows,
    shuffles_of_writes,
)
from tidewell.functions.times import DAY, SECOND
from tidewell.jobs import retention, upsert
from tidewell.operators import interpolate, keyed, versions
from tidewell.sources.table import Batch, Table
from tidewell.streaming.monitors import RegularFeed

ROWS = 20_000


@pytest.fixture
def readings(spark, no_broadcasts):
    """Synthetic readings with unique keys, one per second, assigned round-robin to ten factories."""
    return spark.range(ROWS).selectExpr(
        "id AS reading_id",
        "'p' AS province",
        "'r' AS region",
        "string(id % 10) AS factory",
        "'still_water' AS measure_name",
        f"timestamp_seconds({int(START.timestamp())} + id) AS time",
        "1D AS measure_double",
        "bigint(NULL) AS measure_bigint",
        "string(NULL) AS measure_varchar",
        "boolean(NULL) AS measure_boolean",
        "1L AS version",
        "time AS arrived_at",
    )


@pytest.fixture
def corrections(readings):
    """A second version of every hundredth reading."""
    correction_exprs = [
        "reading_id AS correction_id",
        "arrived_at AS sent_at",
        "2D AS measure_double",
        "2L AS version",
    ]
    return readings.filter("reading_id % 100 = 0").selectExpr(
        *versions.READING_KEY, *correction_exprs
    )


@pytest.fixture
def table(spark, tmp_path, readings):
    table = Table(spark, tmp_path / "records", "time")
    upsert.upsert_records(readings, table)
    return table


@pytest.fixture
def rejects(spark, tmp_path):
    return Table(spark, tmp_path / "rejects")


def test_unique_readings_skip_conflict_resolution_shuffle(
    spark, tmp_path, readings, rejects
):
    table = Table(spark, tmp_path / "kept", "time")
    duplicates_df = readings.filter("reading_id < 5")
    incoming_df = readings.union(duplicates_df).union(
        duplicates_df.withColumns({"version": F.lit(2), "reading_id": F.lit(ROWS)})
    )
    with shuffles_of_writes() as shuffle_counts:
        outcomes_df = upsert.apply_readings(incoming_df, table, rejects)
    # Each row is shuffled once as a hash and once for the write.
    assert ROWS <= sum(shuffle_counts) < 2.1 * ROWS
    assert_rows(
        outcomes_df.groupBy("outcome").count(),
        [("inserted", ROWS), ("unchanged", 5), ("updated", 5)],
    )
    assert_rows(table.read().groupBy("version").count(), [(1, ROWS - 5), (2, 5)])


def max_partition_rows(df) -> int:
    return max(df.rdd.glom().map(len).collect())


def test_align_measures_bounds_partition_size_for_long_grid(spark, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 2000)
    endpoints = [
        ("a", name, at(seconds), float(seconds))
        for name in "xy"
        for seconds in (0, ROWS)
    ]
    points_df = make_df(
        spark,
        "factory string, measure_name string, time timestamp, value double",
        endpoints,
    )
    aligned_df = interpolate.align_measures(points_df, ["factory"], ["x", "y"], SECOND)
    assert max_partition_rows(aligned_df) < 1000
    assert_rows(
        aligned_df,
        [("a", at(seconds), seconds, seconds) for seconds in range(ROWS + 1)],
    )


def test_table_read_shuffles_only_updated_records(
    readings, corrections, table, rejects
):
    upsert.apply_readings(readings.withColumn("region", F.lit("other")), table, rejects)
    upsert.apply_corrections(corrections, table, rejects)
    assert 0 < count_shuffled_rows(table.read()) < ROWS / 10
    assert_rows(
        table.read().groupBy("version").count(), [(1, 2 * ROWS - 200), (2, 200)]
    )
    assert not [name for name in table.read().columns if name.startswith("_")]


def test_applying_and_replaying_corrections_avoids_full_table_shuffle(
    corrections, table, rejects
):
    for outcome in ("updated", "unchanged"):
        with shuffles_of_writes() as shuffle_counts:
            outcomes_df = upsert.apply_corrections(corrections, table, rejects)
        assert 0 < sum(shuffle_counts) < ROWS / 2
        assert_rows(outcomes_df.groupBy("outcome").count(), [(outcome, 200)])


def test_landing_log_upsert_shuffles_rows_once(spark, tmp_path, readings):
    table = Table(spark, tmp_path / "landed", "time")
    updates_df = readings.filter("reading_id < 5").withColumn("version", F.lit(2))
    unversioned_df = readings.withColumn("version", F.lit(None).cast("long"))
    with shuffles_of_writes() as shuffle_counts:
        assert upsert.upsert_records(unversioned_df.union(updates_df), table) == ROWS
    assert ROWS <= shuffle_counts[-1] < 1.1 * ROWS
    assert_rows(table.read().groupBy("version").count(), [(1, ROWS - 5), (2, 5)])


def test_refresh_shuffles_only_records_in_affected_bins(
    spark, tmp_path, corrections, table, rejects
):
    bins_table = Table(spark, tmp_path / "bins", "binned_timestamp")
    upsert.write_bins(table.read(), bins_table, 20 * SECOND)
    upsert.apply_corrections(corrections, table, rejects)
    with shuffles_of_writes() as shuffle_counts:
        assert upsert.refresh_bins(corrections, table, bins_table, 20 * SECOND) == 200
    assert 0 < sum(shuffle_counts) < ROWS / 2
    assert_rows(
        bins_table.read().groupBy("refreshed", "avg_value").count(),
        [(True, 1.5, 200), (False, 1.0, 9800)],
    )


def test_large_upsert_compares_only_matching_keys(
    spark, tmp_path, readings, corrections
):
    live_table = Table(spark, tmp_path / "live", "time")
    upsert.upsert_by_version(corrections, live_table)
    with shuffles_of_writes() as shuffle_counts:
        assert upsert.upsert_by_version(readings, live_table) == ROWS - 200
    assert (
        0 < shuffle_counts[-1] < 1.1 * ROWS
        and count_shuffled_rows(live_table.read()) < ROWS / 10
    )
    assert_rows(
        live_table.read().groupBy("version").count(), [(1, ROWS - 200), (2, 200)]
    )


def test_nightly_maintenance_avoids_full_table_shuffle(
    spark, tmp_path, corrections, table, rejects
):
    corrections.write.parquet(str(tmp_path / "sent"))
    incoming_df = spark.read.parquet(str(tmp_path / "sent"))
    ledger = Table(spark, tmp_path / "ledger")
    table.set_properties(retention.Retention().as_properties())
    with shuffles_of_writes() as shuffle_counts:
        assert (
            retention.run_nightly_maintenance(
                incoming_df,
                table,
                rejects,
                ledger,
                str(tmp_path / "old"),
                START + 9 * DAY,
            )
            == ROWS
        )
    assert 0 < sum(shuffle_counts) < ROWS / 2
    archived_df = retention.read_archive(table, str(tmp_path / "old"))
    assert_rows(archived_df.groupBy("version").count(), [(1, ROWS - 200), (2, 200)])


def test_corrections_to_low_volume_keys_resolve_in_one_shuffle(readings, corrections):
    outcomes_df = upsert.resolve_corrections(
        readings.filter("reading_id % 100 = 0"), corrections
    )
    # Corrections are shuffled first as hashes, then together with their matching records.
    assert 0 < count_shuffled_rows(outcomes_df) <= 3 * 200
    assert_rows(outcomes_df.groupBy("outcome").count(), [("updated", 200)])


def test_duplicate_keys_are_counted_in_bounded_partitions(readings, monkeypatch):
    original_materialize = keyed.materialize
    partition_counts = []

    def record_partition_count(df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_materialize(df)

    monkeypatch.setattr(keyed, "TASK_ROWS", 500)
    monkeypatch.setattr(keyed, "materialize", record_partition_count)
    incoming_df = readings.union(readings.filter("reading_id = 1"))
    existing_df = readings.filter("reading_id = 2")
    candidates_df, unique_df = keyed.split_duplicate_candidates(
        incoming_df, versions.READING_KEY, existing_df
    )
    assert partition_counts[0] >= ROWS / 500 and unique_df.count() == ROWS - 2
    assert_rows(candidates_df.select("reading_id"), [(1,), (1,), (2,)])


def test_multi_measure_pivot_bounds_partition_size_and_deduplicates_before_shuffle(
    spark, readings, monkeypatch
):
    monkeypatch.setattr(keyed, "TASK_ROWS", 800)
    retries_df = readings.filter("reading_id = 0").withColumn(
        "version", F.explode(F.sequence(F.lit(1), F.lit(ROWS)))
    )
    wide_df = versions.to_multi_measure(
        readings.union(retries_df), ["factory"], {"still_water": "measure_double"}
    )
    assert (
        max_partition_rows(wide_df) < 1000 and count_shuffled_rows(wide_df) < 1.1 * ROWS
    )
    assert_rows(wide_df, readings.select("factory", "time", "measure_double"))


def test_feed_joins_only_grid_times_shared_between_batches(spark, tmp_path, readings):
    single_batch_feed = RegularFeed(spark, tmp_path / "whole")
    multi_batch_feed = RegularFeed(spark, tmp_path / "batched")
    is_late = (F.col("factory") < "5") | (F.col("reading_id") % 1000 == 9)
    single_batch_feed.store(single_batch_feed.changes(readings), Batch("stream", 0))
    multi_batch_feed.store(
        multi_batch_feed.changes(readings.filter(~is_late)), Batch("stream", 0)
    )
    with shuffles_of_writes() as shuffle_counts:
        multi_batch_feed.store(
            multi_batch_feed.changes(readings.filter(is_late)), Batch("stream", 1)
        )
    row_count = single_batch_feed.result().count()
    assert (
        0 < shuffle_counts[-1] < 0.6 * row_count
        and count_shuffled_rows(multi_batch_feed.result()) < row_count / 10
    )
    assert_rows(multi_batch_feed.result(), single_batch_feed.result())
