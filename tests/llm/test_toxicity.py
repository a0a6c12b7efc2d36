"""The insults in these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest

from tests.helpers import (
    assert_rows,
    collect_dicts,
    make_df,
    get_physical_plan,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    read_sample_rows,
)
from tidewell.llm import queries
from tidewell.llm.block_max import BlockMaxIndex
from tidewell.llm.toxicity import fit_toxicity

INSULTS = ["grub", "Muckwit,", "muckwits", "ÉCHU", "fop!"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_returns_exact_nearest_neighbours(k):
    rng = np.random.default_rng(k)
    vectors = (
        rng.integers(1, 5, (1500, 40))
        / 4
        * (rng.random((1500, 40)) < 0.5 / np.arange(1, 41))
    )
    vectors = vectors[np.argsort(vectors.argmax(axis=1))]
    index = BlockMaxIndex(*vectors.nonzero(), vectors[vectors > 0], 41)
    for _ in range(50):
        terms = rng.choice(40, 4, replace=False)
        weights = rng.integers(1, 5, 4) / 4
        dot_products = vectors[:, terms] @ weights
        expected = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(terms, weights, k)
        assert (actual.tolist(), scores.tolist()) == (
            expected.tolist(),
            dot_products[expected].tolist(),
        )
    assert len(index.nearest(np.array([40]), np.ones(1), k)[0]) == 0


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(7)
    texts = [
        random_words(rng, 80) + rng.choices(INSULTS, k=3 * (doc_id % 5 == 0))
        for doc_id in range(300)
    ]
    near_duplicate_base = random_words(rng, 400) + ["innocent", *INSULTS]
    texts += [replace_random_words(rng, near_duplicate_base, 1) for _ in range(40)]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(340)]
    rows = [*enumerate(map(" ".join, texts)), *enumerate(EDGE_CASE_TEXTS, 400)]
    edge_case_labels = [(0, 1), (1, None), (None, 1), (400, 0), (401, 0), (9999, 1)]
    return fit_toxicity(
        documents(spark, rows + rows[:2]),
        make_df(spark, LABELS_SCHEMA, labels + edge_case_labels),
    )


def test_detects_sparse_toxic_terms_in_long_text(spark, model):
    long_text = " ".join(random_words(random.Random(8), 100_000))
    clean_rows = [
        (1, long_text),
        (2, "an innocent remark"),
        (2, "an innocent remark"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs = documents(
        spark,
        [*clean_rows, (3, f"{long_text} échu MUCKWITTED"), (None, "you grub, you fop")],
    )
    scored = {row["doc_id"]: row for row in collect_dicts(model.score(docs))}
    assert {doc_id for doc_id, row in scored.items() if row["score"] >= 0.5} == {
        3,
        None,
    }
    assert 0 < scored[10]["score"] == scored[11]["score"] < 0.1
    assert sorted(scored[None]["terms"]) == ["fop", "grub"]
    assert all(
        neighbour["toxic"] and 0 < neighbour["similarity"] <= 1 + 1e-9
        for neighbour in scored[None]["neighbours"]
    )

    non_toxic_df = model.drop_toxic(docs)
    assert non_toxic_df.columns == docs.columns
    assert_rows(non_toxic_df.select("doc_id", "text"), clean_rows)


def test_accuracy_and_calibration_on_held_out_documents(spark, data_root):
    corpus_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir)
    rows = collect_tuples(scored_df.select("doc_id", "held_out", "score"))
    assert len(rows) == len(
        read_sample_rows(corpus_dir)
    ) and "Exchange" not in get_physical_plan(scored_df)
    labels = dict(read_sample_rows(corpus_dir, "labels", ("doc_id", "toxic")))
    eval_rows = [
        (labels[doc_id], score)
        for doc_id, held_out, score in rows
        if held_out and doc_id in labels
    ]
    confusion = Counter((toxic, score >= 0.5) for toxic, score in eval_rows)
    assert (
        confusion[0, True] <= 0.01 * confusion[0, False]
        and confusion[1, False] <= 0.1 * confusion[1, True]
    ), confusion
    assert sum(score for _, score in eval_rows) == pytest.approx(
        sum(toxic for toxic, _ in eval_rows), rel=0.1
    )


def test_no_labels_and_no_documents(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABELS_SCHEMA, []))
    assert_rows(
        model.score(documents(spark, [(1, "grub")])),
        [(1, 0.25, [], [])],
        tolerance=1e-3,
    )
    assert collect_tuples(model.score(documents(spark, []))) == []
