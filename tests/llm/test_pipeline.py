"""The insults in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import collect_dicts, make_df, collect_tuples
from tests.llm.corpus import documents, replace_random_words, random_words
from tidewell.llm.tokens import ID_TYPE, get_vocabulary_path
from tidewell.sources import storage


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(rows, labels):
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        make_df(spark, "doc_id long, toxic int", labels).write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_corpus


@pytest.fixture
def inputs(monkeypatch):
    """Capture the input rows of each pipeline stage, keyed by stage name."""
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, folder):
            stage_inputs[name] = collect_dicts(docs)
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [spy_on_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    return stage_inputs


def test_applies_all_stages_despite_repeated_shuffle_output_loss(
    spark, corpus, inputs, monkeypatch
):
    rng = random.Random(10)
    clean_texts = [random_words(rng, length) for length in [*[150] * 119, 6000]]
    texts = dict(enumerate(clean_texts))
    texts |= {200 + i: random_words(rng, 100) + ["grub", "muckwit"] for i in range(30)}
    texts |= {
        300: clean_texts[0],
        301: clean_texts[0],
        302: replace_random_words(rng, clean_texts[1], 2),
    }
    rows = [
        (doc_id, " ".join(words), ["a", "b", None][doc_id % 3])
        for doc_id, words in texts.items()
    ]
    rows += [rows[5], (400, None, "a"), (401, "", None), (None, "without an id", "b")]
    corpus_dir = corpus(
        rows,
        [(doc_id, int(200 <= doc_id < 300)) for doc_id in texts if doc_id % 2]
        + [(2, None)],
    )

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_work_folder = storage.work_folder

    def simulate_shuffle_loss(*args):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        return original_work_folder(*args)

    monkeypatch.setattr(storage, "work_folder", simulate_shuffle_loss)
    chunks = collect_dicts(corpus_pipeline.run(spark, corpus_dir))

    id_counts = {
        name: Counter(row["doc_id"] for row in input_rows)
        for name, input_rows in inputs.items()
    }
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(range(200, 230))
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter(
        [0, 300, 5, 400]
    )
    assert id_counts["near_dedup"] - id_counts["mixing"] == Counter([302])
    assert (
        id_counts["mixing"] - id_counts["packing"]
        and 1 < max(id_counts["packing"].values()) <= 3
    )
    assert all(row in inputs["toxicity"] for row in inputs["packing"])
    assert (
        Counter(chunk["doc_id"] for chunk in chunks if chunk["start"] == 0)
        == id_counts["packing"]
    )


def test_main_writes_tokens_of_deduplicated_documents(
    spark, corpus, capsys, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [corpus_pipeline.STAGES[1], corpus_pipeline.STAGES[-1]],
    )
    texts = [
        " ".join(random_words(random.Random(length), length))
        for length in (0, 30, 3000)
    ]
    corpus_dir = corpus(enumerate(texts * 2), [])
    corpus_pipeline.main(
        [corpus_dir, f"{corpus_dir}/output", "--pad-id", "60000"], spark
    )

    dedup_summary, packing_summary = capsys.readouterr().out.splitlines()
    assert dedup_summary.startswith("exact_dedup: 6 rows in, 3 out")
    sequences = [
        np.frombuffer(row["ids"], ID_TYPE)
        for row in collect_dicts(spark.read.parquet(packing_summary.split()[-1]))
    ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    expected = [
        token
        for text in texts
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, 2)
    ]
    assert {len(ids) for ids in sequences} == {4096}
    assert Counter(
        token for ids in sequences for token in ids.tolist() if token != 60000
    ) == Counter(expected)


def test_no_documents(spark, corpus):
    assert collect_tuples(corpus_pipeline.run(spark, corpus([], []))) == []
