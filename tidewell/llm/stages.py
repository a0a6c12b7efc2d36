"""Run a checkpointed corpus pipeline, so an interrupted job resumes after its last completed stage.

Each stage attempt writes to a new folder. Once the write completes, a manifest pointing to it is published::

    <output>/<stage>-<id>/part-*.parquet
    <output>/stage-<number>.json
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tidewell.sources import storage
from tidewell.sources.dataset import table_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageResult:
    """The input and output paths and row counts of a completed stage."""

    name: str
    source: str
    folder: str
    rows_in: int
    rows_out: int


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str, output: str
) -> list[StageResult]:
    """Run the named stages in order on the documents in ``data_dir``, writing each result under ``output``.

    Stages already completed in ``output`` are skipped, so use a new output folder if the documents change. Raises
    ``ValueError`` if ``output`` was started with different stages or input. A failed stage's files are deleted.
    """
    output = storage.qualify_path(spark, output)
    results = []
    source = storage.qualify_path(spark, table_path(data_dir, "documents"))
    for number, (name, stage) in enumerate(stages, 1):
        manifest = f"{output}/stage-{number}.json"
        if not storage.exists(spark, manifest):
            storage.publish_text(
                spark,
                manifest,
                json.dumps(asdict(_run(spark, name, stage, source, data_dir, output))),
            )
        result = StageResult(**json.loads(storage.read_text(spark, manifest)))
        if (result.name, result.source) != (name, source):
            raise ValueError(
                f"stage {number} in {output} is {result.name} of {result.source}, not {name} of {source}"
            )
        results.append(result)
        source = result.folder
    return results


def _run(
    spark: SparkSession,
    name: str,
    stage: Stage,
    source: str,
    data_dir: str,
    output: str,
) -> StageResult:
    docs = spark.read.parquet(source)
    folder = storage.new_run_folder(output, name)
    try:
        with storage.temporary_stages(spark):
            stage(spark, docs, data_dir).write.parquet(folder, compression="zstd")
    except Exception:
        storage.discard(spark, folder)
        raise
    return StageResult(
        name, source, folder, docs.count(), spark.read.parquet(folder).count()
    )
