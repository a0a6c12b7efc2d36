import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.helpers import assert_rows, simulate_new_process, stop_before_publishing
from tests.llm.corpus import documents
from tidewell.llm.stages import run_stages


@pytest.fixture
def tables(spark, tmp_path):
    documents(spark, [(doc_id, "text") for doc_id in range(12)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    return str(tmp_path)


def make_multiples_stage(factor, calls):
    def filter_multiples(spark, docs, tables):
        calls.append(factor)
        return docs.filter(F.col("doc_id") % factor == 0)

    return f"multiples_of_{factor}", filter_multiples


def test_interrupted_job_reruns_only_unfinished_stage(spark, tables):
    calls, output_dir = [], f"{tables}/output"
    stages = [make_multiples_stage(2, calls), make_multiples_stage(3, calls)]
    with stop_before_publishing("stage-2"):
        run_stages(spark, stages, tables, output_dir)
    with simulate_new_process():
        results = run_stages(spark, stages, tables, output_dir)
    assert run_stages(spark, stages, tables, output_dir) == results and calls == [
        2,
        3,
        3,
    ]
    assert [(result.rows_in, result.rows_out) for result in results] == [
        (12, 6),
        (6, 2),
    ]
    assert_rows(spark.read.parquet(results[-1].folder).select("doc_id"), [(0,), (6,)])


def test_rejects_existing_output_from_different_stages_or_input(spark, tables):
    output_dir = f"{tables}/output"
    run_stages(spark, [make_multiples_stage(2, [])], tables, output_dir)
    for factor, input_dir in ((3, tables), (2, f"{tables}/other")):
        with pytest.raises(ValueError, match="is multiples_of_2 of"):
            run_stages(spark, [make_multiples_stage(factor, [])], input_dir, output_dir)


def test_failed_stage_leaves_no_partial_output(spark, tables, tmp_path):
    def fail(spark, docs, tables):
        return docs.coalesce(1).select(
            F.raise_error("text").cast("string").alias("text")
        )

    with pytest.raises(SparkRuntimeException):
        run_stages(spark, [("failing", fail)], tables, f"{tables}/output")
    assert not list(tmp_path.glob("output/*"))
