"""Null-safe joins and aggregations by key."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.sources.storage import materialize

# Cap the Bloom filter at this many 64-bit words, regardless of key count, so it is safe to broadcast.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 4

TASK_ROWS = 250_000
_BUCKETS = 4096


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Supports inner, left, semi and anti joins."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        operator.and_,
        [
            F.col(key).eqNullSafe(F.col(right_key))
            for key, right_key in right_keys.items()
        ],
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and definite non-matches.

    Only the possible matches need to be joined. They are selected by a Bloom filter with a false positive rate of
    about 1% at five million keys, rising beyond that. Both inputs must return the same rows on every read.
    """
    digest = F.col("_digest")
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(digest, 32), FILTER_WORDS)
    bit_positions = (
        F.shiftright(digest, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bitmask = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )

    # Cast to a common type, since equal values of different types hash differently.
    key_schema = df.select(*keys).union(lookup_df.select(*keys)).schema
    key_hash = F.xxhash64(
        *(F.col(key).cast(field.dataType) for key, field in zip(keys, key_schema))
    ).alias("_digest")
    bloom_df = (
        lookup_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    probed_df = df.select("*", key_hash).join(
        F.broadcast(bloom_df), word_index == F.col("_word"), "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return tuple(
        probed_df.filter(condition).drop("_digest", "_word", "_bits")
        for condition in (might_match, ~might_match)
    )


def filter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return rows whose key is in ``lookup_df``. A Bloom filter drops most non-matches before the shuffle."""
    return null_safe_join(
        split_by_keys(df, lookup_df, keys)[0],
        lookup_df.select(*keys).distinct(),
        keys,
        "left_semi",
    )


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str], *other_dfs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates and rows whose key is definitely unique across ``df`` and ``other_dfs``.

    Only key hashes are shuffled, and the duplicate hashes are materialized. Key types must match across inputs.
    Partitions are sized from ``df``, so ``other_dfs`` should not be much larger or contain a hot key.
    """
    key_hash = F.xxhash64(*keys).alias("_key_hash")
    hashes_df, *other_hash_dfs = (
        input_df.select(key_hash) for input_df in (df, *other_dfs)
    )
    counts_df = aggregate_small_groups(
        hashes_df, ["_key_hash"], [F.count("*").alias("count")], *other_hash_dfs
    )
    duplicates_df = materialize(counts_df.filter(F.col("count") > 1).drop("count"))
    return tuple(
        part.drop("_key_hash")
        for part in split_by_keys(
            df.select("*", key_hash), duplicates_df, ["_key_hash"]
        )
    )


def repartition_by_row_count(
    df: DataFrame, keys: Sequence[str], count: int
) -> DataFrame:
    """Repartition by key for an estimated ``count`` rows, so larger inputs get more tasks instead of larger ones."""
    return df.repartition(
        max(-(-count // TASK_ROWS), df.sparkSession.sparkContext.defaultParallelism),
        *keys,
    )


def aggregate_small_groups(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    *extra_dfs: DataFrame,
) -> DataFrame:
    """Aggregate by high-cardinality keys, where map-side aggregation costs memory and saves little.

    Rows are first counted per hash bucket, and only buckets containing a hot key use map-side aggregation.
    ``extra_dfs`` are included in the aggregation, but are read only once and do not affect partition sizing.
    """
    bucket = F.pmod(F.xxhash64(*keys), _BUCKETS)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    is_hot = bucket.isin(
        [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > total_rows / _BUCKETS + TASK_ROWS
        ]
    )
    df = reduce(DataFrame.union, extra_dfs, df)
    parts = repartition_by_row_count(df.filter(~is_hot), keys, total_rows), df.filter(
        is_hot
    )
    return reduce(
        DataFrame.union, [part.groupBy(*keys).agg(*aggregates) for part in parts]
    )


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per key, with a 1-based row number in ``rank_col``.

    Spark applies the limit in each map task before the shuffle, so even a hot key shuffles few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= count
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")
