from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    POINTS_SCHEMA,
    assert_rows,
    at,
    make_df,
    simulate_new_process,
    count_parquet_rows,
    stop_before_publishing,
)
from tidewell.functions.times import HOUR
from tidewell.session import default_settings
from tidewell.sources import storage
from tidewell.sources.catalog import Database, register_files
from tidewell.sources.table import COMPACTION_REVISIONS, Batch, Table

MONDAY = ("a", at(0), 1.0)
TUESDAY = ("b", at(86_400), 2.0)


@pytest.fixture
def table(spark, tmp_path):
    table = Table(spark, tmp_path / "a table", "time")
    assert table.append(make_df(spark, POINTS_SCHEMA, [MONDAY, TUESDAY])) == 2
    return table


def reopen_table(table):
    return Table(table.spark, table.path)


def test_schema_evolution_null_fills_new_columns_and_rejects_type_changes(spark, table):
    table.append(make_df(spark, "time timestamp, note string", [(at(5), "new")]))
    assert_rows(
        reopen_table(table).read(),
        [(*MONDAY, None), (*TUESDAY, None), (None, at(5), None, "new")],
    )
    with pytest.raises(TypeError, match="value"):
        table.append(make_df(spark, "time timestamp, value string", []))


def test_merge_rewrites_only_affected_partitions(spark, table):
    original_folders = set(table.folders)
    sum_expr = F.sum("value").alias("value")
    table.merge(
        make_df(spark, POINTS_SCHEMA, [TUESDAY]),
        lambda df: df.groupBy("factory", "time").agg(sum_expr),
    )
    assert_rows(table.read(), [MONDAY, ("b", at(86_400), 4.0)])
    assert [
        table.folders[folder] for folder in original_folders & table.folders.keys()
    ] == [table.period_at(at(0))]


def test_read_prunes_partitions_with_custom_period(spark, tmp_path):
    table = Table(spark, tmp_path, "time", HOUR)
    rows = [("a", at(hour * 3600.0 - 60 * 365 * 86_400), 1.0) for hour in range(4)]
    table.append(make_df(spark, POINTS_SCHEMA, rows))
    pruned_df = reopen_table(table).read_from(rows[2][1] + HOUR / 2)
    assert_rows(pruned_df, rows[2:])
    assert len(pruned_df.inputFiles()) == 2


def test_interrupted_or_failed_write_leaves_table_unchanged(spark, table):
    with stop_before_publishing("versions"):
        table.overwrite(make_df(spark, POINTS_SCHEMA, [MONDAY]))
    with pytest.raises(Exception, match="needs a time"):
        table.overwrite(make_df(spark, POINTS_SCHEMA, [MONDAY, ("c", None, 3.0)]))
    assert_rows(reopen_table(table).read(), [MONDAY, TUESDAY])


def test_replayed_batch_is_skipped(spark, table):
    df = make_df(spark, POINTS_SCHEMA, [MONDAY])
    batch_ids = [
        Batch("w", 0),
        Batch("w", 0),
        Batch("w", 1),
        Batch("w", 0),
        Batch("other", 0),
    ]
    assert [reopen_table(table).append(df, batch_id) for batch_id in batch_ids] == [
        1,
        0,
        1,
        0,
        1,
    ]


def test_reopened_table_loads_latest_version(table):
    for version in range(2, 19):
        table.set_properties({"n": version})
        assert (reopen_table(table).version, reopen_table(table).properties) == (
            version,
            {"n": version},
        )


def test_concurrent_writer_is_rejected(spark, table):
    stale_writer = reopen_table(table)
    table.set_properties({"owner": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.append(make_df(spark, POINTS_SCHEMA, [MONDAY]))


def test_reclaim_after_reopen_deletes_current_run_folders_and_reports_others(
    spark, table, tmp_path
):
    original_folders = sorted(table.folders)
    with simulate_new_process():
        reopen_table(table).overwrite(make_df(spark, POINTS_SCHEMA, [MONDAY]))
        reopen_table(table).drop()
        assert not reopen_table(table).exists
        assert reopen_table(table).reclaim() == original_folders
        assert count_parquet_rows(tmp_path) == 2
    assert reopen_table(table).reclaim() == [] and count_parquet_rows(tmp_path) == 0


def test_revisions_replace_only_earlier_rows_and_are_compacted_at_threshold(
    spark, table
):
    expected = {("a", at(0)): 1.0, ("b", at(86_400)): 2.0}
    for revision in range(COMPACTION_REVISIONS + 1):
        rows = [
            ("a", at(0), float(revision)),
            (None, at(revision % 2), float(revision)),
        ]
        assert (
            reopen_table(table).revise(
                make_df(spark, POINTS_SCHEMA, rows), ["time", "factory"]
            )
            == 2
        )
        expected |= {row[:2]: row[2] for row in rows}
    table = reopen_table(table)
    assert len(table.revisions) == 1 and len(table.folders) == 3
    table.append(make_df(spark, POINTS_SCHEMA, [MONDAY]))
    table.consolidate(max_writes=1)
    assert_rows(
        table.read(), [*((*key, value) for key, value in expected.items()), MONDAY]
    )
    assert_rows(
        table.read_around(
            make_df(
                spark, POINTS_SCHEMA, [("x", at(86_401), 0.0), ("x", at(9000), 0.0)]
            )
        ),
        [TUESDAY],
    )


def test_unreferenced_folders_are_retained_until_grace_period_expires(spark, table):
    snapshot_df = table.read()
    table.overwrite(make_df(spark, POINTS_SCHEMA, [MONDAY]))
    table.reclaim(grace=HOUR)
    assert_rows(snapshot_df, [MONDAY, TUESDAY])
    table.reclaim()
    assert len(storage.list_names(spark, f"{table.path}/data")) == 1


def test_small_writes_are_compacted_only_once(spark, table):
    folder_counts = []
    for _ in range(6):
        table.append(make_df(spark, POINTS_SCHEMA, [MONDAY, TUESDAY]))
        table.consolidate(max_writes=3)
        folder_counts.append(len(table.folders))
    assert folder_counts == [4, 2, 4, 6, 4, 6]
    assert_rows(table.read(), [MONDAY, TUESDAY] * 7)


def test_discard_rejects_paths_not_created_by_current_run(spark, tmp_path):
    run_dir = storage.new_run_folder(str(tmp_path), "own")
    for path in (str(tmp_path), f"{run_dir}/..", f"{tmp_path}/own"):
        with pytest.raises(PermissionError):
            storage.discard(spark, path)
    assert tmp_path.exists()


def test_materialized_data_is_written_under_checkpoint_root_and_cleaned_up(spark):
    with storage.temporary_stages(spark):
        df = storage.materialize(spark.range(3).coalesce(1))
        [file] = (Path(url.removeprefix("file://")) for url in df.inputFiles())
        assert (
            file.is_relative_to(
                storage.get_checkpoint_root(spark).removeprefix("file:")
            )
            and file.exists()
        )
    assert not file.exists()
    assert spark.conf.get("spark.checkpoint.dir", None) in (
        None,
        storage.get_checkpoint_root(spark),
    )


def test_default_settings_preserve_user_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: "1", unset_key: "5"}):
        with default_settings(spark, {unset_key: "5"}):
            assert spark.conf.get(configured_key) == "8"
        assert spark.conf.get(unset_key) == "5"
    assert spark.conf.get(unset_key, None) is None


def test_registered_table_can_be_queried_by_name(spark, tmp_path):
    database = Database(spark, tmp_path / "it's here", "by_name")
    table = database.table("points", time_column="time")
    table.append(make_df(spark, POINTS_SCHEMA, [("gone", at(0), 0.0)]))
    table.overwrite(make_df(spark, POINTS_SCHEMA, [MONDAY]))
    table.append(make_df(spark, POINTS_SCHEMA, [MONDAY, TUESDAY]))
    assert_rows(
        spark.sql(f"SELECT factory, time, value FROM {database.register('points')}"),
        [MONDAY, MONDAY, TUESDAY],
    )


def test_register_files_does_not_overwrite_unowned_catalog_table(spark, tmp_path):
    spark.range(3).write.saveAsTable("default.theirs", path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="someone else"):
        register_files(spark, "default", "theirs", str(tmp_path), spark.range(1).schema)
    assert spark.table("default.theirs").count() == 3
