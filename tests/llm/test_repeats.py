import hashlib
import random
from collections import Counter
from itertools import compress, groupby
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import (
    assert_rows,
    count_shuffled_rows,
    shuffles_of_writes,
    collect_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    read_sample_rows,
    utf8,
)
from tidewell.llm import queries, sampled_suffixes
from tidewell.llm.deep_shallow import sort_suffixes
from tidewell.llm.substring_dedup import remove_repeated_passages
from tidewell.llm.suffix_array_dedup import remove_repeated_bytes
from tidewell.llm.suffix_tree import build_tree, internal_nodes


def windows(symbols, size):
    return (symbols[start : start + size] for start in range(len(symbols) - size + 1))


def remove_repeated_windows(symbols, size, is_repeat):
    """Return the symbols outside repeated windows and the half-open (start, end) spans that were removed."""
    keep_mask = [True] * len(symbols)
    for start, window in enumerate(windows(symbols, size)):
        if is_repeat(window):
            keep_mask[start : start + size] = [False] * size
    removed_runs = [
        list(run)
        for is_kept, run in groupby(range(len(keep_mask)), keep_mask.__getitem__)
        if not is_kept
    ]
    return list(compress(symbols, keep_mask)), [
        (run[0], run[-1] + 1) for run in removed_runs
    ]


def brute_force_passage_dedup(rows, size):
    ranked_docs = [
        (float("inf") if doc_id is None else doc_id, tuple(utf8(text).split()))
        for doc_id, text in rows
    ]
    min_ranks = {
        window: rank
        for rank, words in sorted(ranked_docs, reverse=True)
        for window in windows(words, size)
    }
    for (doc_id, _), (rank, words) in zip(rows, ranked_docs):
        kept_words, removed_spans = remove_repeated_windows(
            words, size, lambda window, rank=rank: min_ranks[window] < rank
        )
        yield doc_id, len(words), len(words) - len(
            kept_words
        ), removed_spans, b" ".join(kept_words).decode()


def brute_force_byte_dedup(rows, size):
    window_counts = Counter(
        hash(window) for _, text in rows for window in windows(utf8(text), size)
    )
    for doc_id, text in rows:
        kept_bytes, removed_spans = remove_repeated_windows(
            utf8(text), size, lambda window: window_counts[hash(window)] > 1
        )
        yield doc_id, len(utf8(text)), len(utf8(text)) - len(
            kept_bytes
        ), removed_spans, bytes(kept_bytes)


def make_repetitive_corpus():
    """Build rows with a shared passage, near and exact duplicates, and periodic, two-word-vocabulary, long and edge-case texts."""
    rng = random.Random(2)
    passage = random_words(rng, 70)
    base_doc = random_words(rng, 300)
    long_doc = random_words(rng, 70_000)
    texts = [
        random_words(rng, rng.randrange(80))
        + passage[rng.randrange(30) :]
        + random_words(rng, 40)
        for _ in range(120)
    ]
    texts += [replace_random_words(rng, base_doc, rng.randrange(6)) for _ in range(60)]
    texts += [random_words(rng, rng.randrange(120), vocabulary=2) for _ in range(40)]
    texts += [
        random_words(rng, period, vocabulary=3) * (400 // period)
        for period in (1, 1, 1, 2, 3, 7, 60, 200)
    ]
    texts += [
        long_doc,
        long_doc[65_400:65_700],
        long_doc[13_300:13_500],
        ["é" * 300],
        ["z" * 200],
        ["y" * 201],
    ]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    rows = list(enumerate(texts, -3))
    return (
        rows
        + [(1000, " ".join(random_words(rng, 90)))] * 2
        + [(None, "\n".join(base_doc))]
    )


@pytest.mark.parametrize(
    "words, group_suffixes", [(50, 2048), (50, 8), (9, 3), (1, 50)]
)
def test_passage_dedup_matches_brute_force(spark, words, group_suffixes):
    rows = make_repetitive_corpus()
    result_df = remove_repeated_passages(documents(spark, rows), words, group_suffixes)
    assert_rows(result_df, brute_force_passage_dedup(rows, words))


@pytest.mark.parametrize("length, group_suffixes", [(200, 2048), (200, 8), (23, 5)])
def test_byte_dedup_matches_brute_force(spark, length, group_suffixes):
    rows = make_repetitive_corpus()
    result_df = remove_repeated_bytes(documents(spark, rows), length, group_suffixes)
    assert_rows(result_df, brute_force_byte_dedup(rows, length))


def test_suffix_groups_respect_size_limit(spark):
    max_group_sizes = []
    original_map_groups = sampled_suffixes.map_groups

    def spy_on_map_groups(groups, *args):
        max_group_sizes.append(
            groups.groupBy("prefix").count().agg(F.max("count")).first()[0]
        )
        return original_map_groups(groups, *args)

    with mock.patch.object(sampled_suffixes, "map_groups", spy_on_map_groups):
        remove_repeated_passages(
            documents(spark, make_repetitive_corpus()), 50, group_suffixes=20
        )
    assert 2 <= max_group_sizes[0] <= 20


def test_passage_dedup_on_sample_corpus(spark, sample_dir):
    expected = brute_force_passage_dedup(read_sample_rows(sample_dir), 50)
    expected_hashed = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest()) for row in expected
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected_hashed)


def test_byte_dedup_on_sample_corpus(spark, sample_dir):
    expected = brute_force_byte_dedup(read_sample_rows(sample_dir), 200)
    expected_hashed = [
        (*row[:3], len(row[3]), hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_rows(queries.repeated_bytes(spark, sample_dir), expected_hashed)


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_no_documents(spark, remove):
    assert collect_tuples(remove(documents(spark, []))) == []


@given(
    st.lists(
        st.lists(st.sampled_from([b"\x00", b"a", b"\xff", b"a" * 30]), max_size=8).map(
            b"".join
        ),
        max_size=40,
    )
)
def test_deep_shallow_sort_matches_builtin_sort(suffixes):
    expected = sorted(range(len(suffixes)), key=suffixes.__getitem__)
    assert sort_suffixes(suffixes) == sort_suffixes(suffixes, shallow=0) == expected


def test_internal_nodes_are_the_branching_repeats():
    tree = build_tree(["banana"[start:] for start in range(6)])
    actual = {node.path[: node.depth]: node.leaves for node in internal_nodes(tree)}
    assert actual == {"a": [1, 3, 5], "ana": [1, 3], "na": [2, 4]}


def test_skewed_prefix_does_not_shuffle_other_suffixes(spark, no_broadcasts):
    search = sampled_suffixes.Search(4, False, bytes, bytes, None, None)
    samples_df = spark.range(10_000, 20_000).selectExpr(
        "greatest(id, 10049) AS prefix",
        "id AS order_id",
        "id AS row_hash",
        "array(0) AS places",
        "0 AS lead",
        "binary(right(string(id), 4)) AS context",
    )
    with shuffles_of_writes() as shuffled_row_counts:
        groups_df, _ = sampled_suffixes._partition_by_prefix(samples_df, search, 10)
    assert sum(shuffled_row_counts[1:]) + count_shuffled_rows(groups_df) < 1000
    assert_rows(groups_df.drop("prefix"), samples_df.drop("prefix"))
