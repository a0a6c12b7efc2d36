import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest

from tests.helpers import assert_rows, make_df, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_words,
    read_sample_rows,
    utf8,
)
from tidewell.llm import near_dedup, queries
from tidewell.llm.bottom_k import NearDuplicateMatcher, SimilarityConfig
from tidewell.llm.components import connected_components
from tidewell.llm.near_dedup import drop_near_duplicates, find_near_duplicates


def shingles(text):
    words = utf8(text).lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force_near_duplicates(rows, threshold):
    shingle_sets = [shingles(text) for _, text in rows]
    inverted_index = defaultdict(list)
    for row_index, doc_shingles in enumerate(shingle_sets):
        for shingle in doc_shingles if rows[row_index][0] is not None else ():
            inverted_index[shingle].append(row_index)
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, b), intersection_size in Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    ).items():
        if intersection_size >= Fraction(str(threshold)) * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            min_id, max_id = sorted(
                (component_ids[rows[a][0]], component_ids[rows[b][0]])
            )
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (
            doc_id,
            len(doc_shingles),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for (doc_id, _), doc_shingles in zip(rows, shingle_sets)
    ]


def make_near_duplicate_corpus():
    """Build a corpus with a large near-threshold cluster, an edit chain, a shared prefix, duplicates and edge cases."""
    rng = random.Random(1)
    base = random_words(rng, 200)
    chain_doc = random_words(rng, 150)
    shared_prefix = random_words(rng, 120)
    long_doc = random_words(rng, 40_000)
    texts = [
        replace_random_words(rng, base, rng.choice([0, 1, 1, 2, 3, 4, 5]))
        for _ in range(150)
    ]
    for _ in range(60):
        texts.append(chain_doc := replace_random_words(rng, chain_doc, 2))
    texts += [
        shared_prefix + random_words(rng, rng.randrange(5, 60)) for _ in range(80)
    ]
    texts += [random_words(rng, rng.randrange(1, 30), vocabulary=2) for _ in range(60)]
    texts += [long_doc, replace_random_words(rng, long_doc, 50), *[base] * 300]
    texts = [" ".join(words) for words in texts] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    rows = list(enumerate(texts, -5))
    return (
        rows + rows[:3] + [(None, " ".join(base)), (7, " ".join(random_words(rng, 20)))]
    )


@pytest.mark.parametrize("threshold, block_shingles", [(0.85, 4096), (0.8, 1 << 17)])
def test_components_match_brute_force(spark, threshold, block_shingles):
    rows = make_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(threshold), block_shingles
    )
    assert_rows(result_df, brute_force_near_duplicates(rows, threshold))


def test_avoids_all_pairs_comparison_when_most_variants_are_below_threshold(
    spark, monkeypatch
):
    rng = random.Random(11)
    assignment_counts = []
    original_map_groups = near_dedup.map_groups
    base = random_words(rng, 140)
    rows = [
        (doc_id, " ".join(replace_random_words(rng, base, doc_id and 1 + doc_id % 5)))
        for doc_id in range(1500)
    ]

    def count_and_compare(assignments_df, *args):
        assignment_counts.append(assignments_df.count())
        return original_map_groups(assignments_df, *args)

    monkeypatch.setattr(near_dedup, "map_groups", count_and_compare)
    result_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85), block_shingles=4096
    )
    single_block_groups = NearDuplicateMatcher(SimilarityConfig(0.85)).groups(
        [text.encode() for _, text in rows]
    )
    assert_rows(
        result_df.select("doc_id", "component_id"),
        enumerate(single_block_groups.tolist()),
    )
    assert sum(assignment_counts) < 4 * len(rows)


def test_sample_corpus(spark, sample_dir):
    assert_rows(
        queries.near_duplicates(spark, sample_dir),
        brute_force_near_duplicates(read_sample_rows(sample_dir), 0.85),
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{number}".encode() for number in range(1004)]
    matcher = NearDuplicateMatcher(SimilarityConfig(0.85))
    assert matcher.groups([b" ".join(words), b" ".join(words[:854])]).tolist() == [0, 0]
    assert matcher.groups([b" ".join(words), b" ".join(words[:853])]).tolist() == [0, 1]


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (2, "A b c"),
            (1, "a B\nc"),
            (1, "a B\nc"),
            (3, None),
            (4, ""),
            (None, "a b c"),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a B\nc"), (3, None), (4, ""), (None, "a b c")],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_near_duplicates(documents(spark, []))) == []


def test_rejects_sketch_size_that_risks_false_negatives():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(threshold=0.1, sketch_size=16)


def test_connected_components_of_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(40)]
        + [(900, node) for node in range(100, 500)]
        + [(7000, 7000)]
    )
    expected = [(node, 0) for node in range(41)] + [
        (node, 100) for node in [*range(100, 500), 900]
    ]
    assert_rows(connected_components(make_df(spark, "a long, b long", edges)), expected)
