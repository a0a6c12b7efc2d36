import random
from collections import Counter

import pytest

from tests.helpers import assert_rows, collect_dicts, get_physical_plan, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, utf8
from tidewell.llm import queries
from tidewell.llm.mixing import mix_sources


def reference_targets(source_sizes):
    """Compute per-source targets by iteratively redistributing the excess from capped sources."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, capped = {name: index % 3 + 1 for index, name in enumerate(names)}, {}
    while True:
        remaining_budget, uncapped_weight = sum(source_sizes.values()) - sum(
            capped.values()
        ), sum(weights[n] for n in names if n not in capped)
        targets = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in names
            if name not in capped
        }
        newly_capped = {
            name: 3 * source_sizes[name]
            for name, target in targets.items()
            if target > 3 * source_sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def check_report(report):
    source_sizes, sampled_sizes = Counter(), Counter()
    for row in report:
        source_sizes[row["source"]] += row["size"]
        sampled_sizes[row["source"]] += row["taken"]
    targets = reference_targets(source_sizes)
    max_doc_size = max(row["size"] for row in report)
    for row in report:
        assert (row["source_size"], row["target"]) == (
            source_sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
        assert row["taken"] == row["copies"] * row["size"] <= 3 * row["size"]
    assert all(
        abs(sampled_sizes[name] - target) <= max_doc_size
        for name, target in targets.items()
    )
    assert 0 <= source_sizes.total() - sampled_sizes.total() < max_doc_size


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    sources = (
        ["hot"] * 900 + ["B"] * 20 + ["a"] * 100 + ["é"] * 150 + [None] * 200 + [""] * 3
    )
    rows = [
        (doc_id, "word " * rng.randrange(40), source)
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [
        (2000 + index, text, "a") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return (
        rows
        + edge_case_rows
        + rows[900:903]
        + [(None, "no id", "B"), (3000, None, "wordless")]
    )


@pytest.fixture(scope="module")
def mix(spark, rows):
    return mix_sources(documents(spark, rows), [1, 2, 3])


def test_sampled_sizes_approximate_capped_targets(mix, rows):
    check_report(collect_dicts(mix.report()))
    assert_rows(
        mix.report().select("doc_id", "size"),
        [(row[0], len(utf8(row[1]).split())) for row in rows],
    )


def test_sample_corpus(spark, sample_dir):
    check_report(collect_dicts(queries.source_mix(spark, sample_dir)))


def test_documents_match_reported_copy_counts(mix):
    expected = [
        (row["doc_id"], row["source"], "carried")
        for row in collect_dicts(mix.report())
        for _ in range(row["copies"])
    ]
    assert mix.documents().columns == mix.docs.columns
    assert_rows(mix.documents().select("doc_id", "source", "size"), expected)
    assert "Python" not in get_physical_plan(mix.documents())


def test_stream_is_contiguous_and_prefix_follows_source_weights(mix):
    position, prefix_sizes = 0, Counter()
    for row in collect_dicts(mix.stream().orderBy("position")):
        assert row["position"] == position
        position += (size := len(utf8(row["document"]["text"]).split()))
        prefix_sizes[row["document"]["source"]] += size * (position < 8000)
    assert prefix_sizes["a"] == pytest.approx(3 * prefix_sizes["hot"], abs=160)


def test_mix_is_independent_of_row_order_and_range_count(spark, mix, rows, monkeypatch):
    monkeypatch.setattr("tidewell.llm.mixing.LEAST_RANGES", 11)
    assert_rows(
        mix_sources(documents(spark, rows[::-1], partitions=5), [1, 2, 3]).report(),
        mix.report(),
    )


def test_named_weights_exclude_unlisted_sources(spark):
    docs = documents(
        spark, [(1, "a b", "x"), (2, "c d", None), (3, "e f g h", "unnamed")]
    )
    report_df = mix_sources(docs, {"x": 3, None: 1}).report()
    assert_rows(
        report_df.select("doc_id", "target", "taken"),
        [(1, 6.0, 6), (2, 2.0, 2), (3, 0.0, 0)],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(mix_sources(documents(spark, []), [1, 2, 3]).report()) == []
