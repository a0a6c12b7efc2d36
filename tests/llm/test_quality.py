import random
from collections import Counter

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
    random_words,
    read_sample_rows,
    utf8,
)
from tidewell.llm import queries
from tidewell.llm.quality import (
    QualityRules,
    evaluate_quality,
    build_line_examples,
    train_line_model,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
EXAMPLES_SCHEMA = "text string, boilerplate array<boolean>"


def reference_counts(doc_id, text):
    words = [word.decode() for word in utf8(text).split()]
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    labels = queries.read_labels(spark, sample_dir).filter("doc_id % 2 = 0")
    return train_line_model(
        build_line_examples(queries.read_documents(spark, sample_dir), labels)
    )


def test_counts_match_reference_on_edge_cases(spark, model):
    rng = random.Random(5)
    unique = [f"w{i}" for i in range(50)]
    texts = [
        unique,
        unique[:49],
        unique[:25] + ["x"] * 25,
        unique[:24] + ["x"] * 26,
        random_words(rng, 200_000, 90),
    ]
    texts = [
        *map(" ".join, texts),
        "a <b>\n\n \na <b>\na <b>\r\n \n",
        "a a a a",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    quality_df = evaluate_quality(documents(spark, rows), model)
    assert_rows(
        quality_df.select(COUNT_COLUMNS), [reference_counts(*row) for row in rows]
    )
    assert quality_df.filter("kept AND base_failed").isEmpty()


def test_counts_match_reference_on_sample_corpus(spark, sample_dir):
    quality_df = queries.quality_verdicts(spark, sample_dir)
    assert_rows(
        quality_df.select(COUNT_COLUMNS),
        [reference_counts(*row) for row in read_sample_rows(sample_dir)],
    )
    assert "Exchange" not in get_physical_plan(quality_df)


def test_line_model_alone_classifies_held_out_documents(spark, sample_dir, model):
    quality_df = evaluate_quality(
        queries.read_documents(spark, sample_dir), model, QualityRules(10, 100)
    )
    predictions = dict(
        collect_tuples(
            quality_df.filter("doc_id % 2 = 1 AND NOT base_failed").select(
                "doc_id", "kept"
            )
        )
    )
    labels = read_sample_rows(sample_dir, "labels", ("doc_id", "quality"))
    confusion = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_filters_documents_by_content_share(spark, model):
    rng = random.Random(6)
    content_lines = [
        " ".join(random_words(rng, 60)).capitalize() + "." for _ in range(3)
    ]
    menu_lines = [" | ".join(random_words(rng, 30)) for _ in range(4)]
    docs = documents(
        spark,
        [
            (1, "\n".join(menu_lines[:2] + content_lines)),
            (2, "\n".join(menu_lines + content_lines[:1])),
        ],
    )
    mostly_content, mostly_boilerplate = collect_dicts(
        evaluate_quality(docs, model).orderBy("doc_id")
    )
    assert mostly_content["kept"] and mostly_content["content"] == "\n".join(
        content_lines
    )
    assert not mostly_boilerplate["kept"] and not mostly_boilerplate["base_failed"]


def test_long_training_example_is_not_truncated(spark):
    lines = [f"Line {i} is plain." for i in range(50_000)] + [
        f"| {i} |" for i in range(300)
    ]
    examples = make_df(
        spark,
        EXAMPLES_SCHEMA,
        [("\n".join(lines), [line.startswith("|") for line in lines]), ("bare", None)],
    )
    docs = documents(spark, [(1, "\n".join(lines[-310:-290]))])
    assert collect_dicts(evaluate_quality(docs, train_line_model(examples)))[0][
        "content"
    ] == "\n".join(lines[-310:-300])


def test_training_requires_one_label_per_line(spark):
    with pytest.raises(ValueError, match="one label for each"):
        train_line_model(
            make_df(spark, EXAMPLES_SCHEMA, [("a\nb", [True, False, True])]),
            example_lines=2,
        )


def test_no_labels_and_no_documents(spark):
    docs = documents(spark, [(1, "| a |\n| b |")])
    model = train_line_model(
        build_line_examples(
            docs, make_df(spark, "doc_id long, quality int", [(1, None)])
        )
    )
    assert collect_tuples(evaluate_quality(docs, model).select("content_share")) == [
        (1.0,)
    ]
    assert collect_tuples(evaluate_quality(documents(spark, []), model)) == []
