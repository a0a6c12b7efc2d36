from collections import defaultdict
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tidewell.llm import exact_dedup
from tidewell.llm.exact_dedup import (
    TextIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
    build_hash_directory,
)

TEXTS = [
    *(f"text {number % 400}" for number in range(600)),
    *["hot"] * 700,
    *EDGE_CASE_TEXTS * 2,
    *["x" * 3_000_000] * 2,
]
ROWS = [
    *enumerate(TEXTS),
    (5, "text 5"),
    (5, "other"),
    (None, "hot"),
    (None, "nameless"),
    *[(9000, "same")] * 300,
]


def brute_force_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, text) for doc_id in ids
        )


def colliding(text):
    return F.shiftleft(F.xxhash64(text), 62)


@pytest.mark.parametrize("hasher", [F.xxhash64, colliding])
def test_grouping_handles_bucket_splits_hash_collisions_and_multilevel_overflow(
    spark, hasher
):
    with mock.patch.object(exact_dedup, "PAGES_PER_MERGE", 3):
        index = TextIndex.build(
            documents(spark, ROWS), bucket_bytes=1 << 20, hasher=hasher
        )
    assert_rows(index.groups(), brute_force_duplicates(ROWS))


def test_persisted_index_finds_duplicates_in_new_corpus(spark, tmp_path):
    TextIndex.build(
        documents(spark, ROWS[:1300]), str(tmp_path / "index"), bucket_bytes=10_000
    )
    new_docs = documents(spark, [(1, "hot"), (2, "text 7"), (3, "Text 7"), (4, None)])
    assert_rows(
        TextIndex(spark, str(tmp_path / "index")).find(new_docs),
        [(1, 1299, 700), (2, 407, 2)],
    )


def test_extended_index_covers_both_corpora_and_grows_hash_directory(spark):
    def count_slots(index):
        return spark.read.parquet(f"{index.folder}/directory").count()

    base_rows = ROWS[590:800]
    new_rows = [row for row in ROWS if len(row[1] or "") < 100]
    base_index = TextIndex.build(documents(spark, base_rows), bucket_bytes=10_000)
    extended_index = base_index.extended(
        documents(spark, new_rows), bucket_bytes=10_000
    )
    assert_rows(extended_index.groups(), brute_force_duplicates(base_rows + new_rows))
    assert_rows(base_index.groups(), brute_force_duplicates(base_rows))
    assert count_slots(extended_index) > count_slots(base_index)


def test_splits_only_buckets_over_capacity():
    assert build_hash_directory(
        np.array([1, 1, 1, 1, 2, 2, 9, 3]), capacity=5
    ).tolist() == [0, 0, 0, 0, 1, 1, 2, 3]
    assert build_hash_directory(np.ones(8), capacity=5).tolist() == [0, 1]


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (2, "a"),
            (2, "b"),
            (3, "b"),
            (4, ""),
            (5, None),
            (None, "c"),
        ],
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "a"), (3, "b"), (5, None), (None, "c")],
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_tuples(find_exact_duplicates(documents(spark, []))) == []
