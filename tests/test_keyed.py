"""Tests for joins and aggregations by key."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, make_df, collect_tuples
from tidewell.operators import keyed


@pytest.mark.parametrize("words, most_suspects", [(1, 2000), (keyed.FILTER_WORDS, 210)])
def test_split_by_keys_has_no_false_negatives_even_with_saturated_filter(
    spark, monkeypatch, words, most_suspects
):
    monkeypatch.setattr(keyed, "FILTER_WORDS", words)
    df = spark.range(2000).select("id", F.when(F.col("id") % 20 > 0, "a").alias("name"))
    lookup_keys = [
        (row_id, "a" if row_id % 20 else None) for row_id in range(0, 2000, 10)
    ]
    candidates_df, unmatched_df = keyed.split_by_keys(
        df, make_df(spark, "id int, name string", lookup_keys * 2), ["id", "name"]
    )
    assert (
        set(lookup_keys) <= set(collect_tuples(candidates_df))
        and candidates_df.count() <= most_suspects
    )
    assert_rows(candidates_df.union(unmatched_df), df)
