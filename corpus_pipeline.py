"""Five-stage pipeline that turns a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. All stages except the
last return rows from their input and preserve every column, regardless of its name. Null text is treated as empty,
and empty input produces empty output.

``run`` returns the position of each document chunk in the packed sequences. ``write_sequences``, which also runs when
this file is executed as a script, writes the token ids themselves and is resumable.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidewell.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from tidewell.llm.bottom_k import SimilarityConfig
from tidewell.llm.stages import StageResult, run_stages
from tidewell.session import build_session
from tidewell.sources import storage


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier on the labels and drop documents with toxicity probability above 0.5. No-op without labels."""
    return toxicity.fit_toxicity(docs, queries.read_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, including fully identical rows, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster linked by 80% five-word shingle similarity. Rows with a null id are kept."""
    return near_dedup.drop_near_duplicates(
        docs, SimilarityConfig(threshold=0.8, width=5)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that per-source word counts follow the source weights."""
    return mixing.mix_sources(docs, queries.SOURCE_WEIGHTS).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. An upsampled document is packed once per copy."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks.

    Each stage's output is checkpointed to shared storage as Parquet, so losing an executor recomputes at most part of
    one stage. Each checkpoint is deleted once the next one is written.
    """
    docs = queries.read_documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = storage.work_folder(spark, name)
        with storage.temporary_stages(spark):
            stage(spark, docs, sf_dir).write.parquet(stage_dir)
        if previous_dir:
            storage.discard(spark, previous_dir)
        docs = spark.read.parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def write_sequences(
    spark: SparkSession, tables: str, output: str, pad_id: int = 0
) -> list[StageResult]:
    """Write each stage's result under ``output``. The last stage holds the training rows from ``packing.assemble``.

    Rerunning after an interruption resumes after the last completed stage.
    """

    def assemble_sequences(
        spark: SparkSession, docs: DataFrame, tables: str
    ) -> DataFrame:
        packed = packing.pack_chunks(
            queries.token_chunks(docs), queries.SEQUENCE_TOKENS
        )
        return packing.assemble(packed, queries.SEQUENCE_TOKENS, pad_id)

    return run_stages(
        spark,
        [*STAGES[:-1], (f"sequences_padded_with_{pad_id}", assemble_sequences)],
        tables,
        output,
    )


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run ``write_sequences`` and print each stage's row counts and output directory."""
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "tables", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for the results; give the same one again to resume"
    )
    parser.add_argument(
        "--pad-id", type=int, default=0, help="the token id that fills up a sequence"
    )
    args = parser.parse_args(argv)
    for result in write_sequences(
        spark or build_session(), args.tables, args.output, args.pad_id
    ):
        print(
            f"{result.name}: {result.rows_in} rows in, {result.rows_out} out, in {result.folder}"
        )


if __name__ == "__main__":
    main()
