"""Tests that jobs recover from losing all executor data: shuffle output and cached blocks."""

from unittest import mock

import pytest

from tests.helpers import assert_rows, run_sql
from tidewell.plans import (
    loading,
    loading_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from tidewell.sources import storage


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(loading.ingest_csv_multi, loading_sql.INGEST_CSV_MULTI, id="load"),
        pytest.param(
            upkeep.write_records_upsert, upkeep_sql.WRITE_RECORDS_UPSERT, id="merge"
        ),
        pytest.param(
            streams.stream_binned_average,
            streams_sql.STREAM_BINNED_AVERAGE,
            id="stream",
        ),
    ],
)
def test_executor_data_loss_after_each_commit_does_not_change_result(
    spark, awkward_dir, monkeypatch, query, statement
):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_publish = storage.publish_text

    def publish_and_drop_executor_data(*args):
        original_publish(*args)
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    monkeypatch.setattr(storage, "publish_text", publish_and_drop_executor_data)
    assert_rows(query(spark, awkward_dir), run_sql(statement, awkward_dir))


def test_checkpoint_root_does_not_fall_back_to_local_dir_on_cluster():
    cluster_session = mock.Mock(**{"conf.get.return_value": None})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_root(cluster_session)
