"""Skew-resistant joins and running totals that distribute hot keys across partitions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.sources.storage import materialize

MAX_HOT_KEYS = 1 << 16
MIN_SHARD_ROWS = 128
PARTITIONS_PER_SUMMARY_FILE = 16


def summarize_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Materialize each key's row ``count`` and extra aggregates, using partial aggregation before the shuffle.

    Shuffle partitions are sized for document text. The summary is much smaller, so it is coalesced into fewer files.
    """
    spark = df.sparkSession
    num_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // PARTITIONS_PER_SUMMARY_FILE
    )
    summary = df.groupBy(key).agg(F.count("*").alias("count"), *aggregates)
    return materialize(
        summary.coalesce(max(num_files, spark.sparkContext.defaultParallelism))
    )


def find_hot_keys(counts: DataFrame, key: str) -> DataFrame:
    """Return the hot keys and their number of ``shards``, given each key's row ``count``.

    A key is hot if it has more than ``1 / MAX_HOT_KEYS`` of all rows and more than ``MIN_SHARD_ROWS`` rows. At most
    ``MAX_HOT_KEYS`` keys can qualify, so the result is safe to collect and broadcast.
    """
    total = counts.agg(F.sum("count")).scalar()
    shards = F.ceil(
        F.col("count") / F.greatest(total / MAX_HOT_KEYS, F.lit(MIN_SHARD_ROWS))
    )
    hot_keys = counts.select(key, shards.alias("shards")).filter(F.col("shards") > 1)
    return counts.sparkSession.createDataFrame(hot_keys.toArrow())


def with_shard_count(df: DataFrame, key: str, hot_keys: DataFrame) -> DataFrame:
    """Add each key's number of ``shards`` from the output of ``find_hot_keys``, defaulting to 1."""
    return df.join(F.broadcast(hot_keys.toDF(key, "shards")), key, "left").fillna(
        1, ["shards"]
    )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting hot keys by the hash of ``salt_col``."""
    left = with_shard_count(df, key, hot_keys).withColumn(
        "shard", F.pmod(F.xxhash64(salt_col), "shards")
    )
    right = with_shard_count(lookup, key, hot_keys).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return (
        left.drop("shards")
        .join(right.drop("shards"), [key, "shard"], how)
        .drop("shard")
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    key_range: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total of ``value`` per key, ordered by ``key_range`` and then ``order_by``.

    Each range is sorted as a separate window partition; only a key's range subtotals are shuffled to a single task.
    Key matching is null-safe. The input is scanned twice.
    """
    ranged = df.withColumn("range", F.struct(*keys, key_range.alias("number")))
    frame = (Window.unboundedPreceding, Window.currentRow)
    range_window = Window.partitionBy(*(F.col("range")[key] for key in keys)).orderBy(
        "range.number"
    )
    subtotals = ranged.groupBy("range").agg(F.sum(value).alias("own"))
    offsets = subtotals.select(
        "range", (F.sum("own").over(range_window) - F.col("own")).alias("earlier")
    )
    local_total = F.sum(value).over(
        Window.partitionBy("range").orderBy(*order_by).rowsBetween(*frame)
    )
    return (
        ranged.join(offsets, "range")
        .withColumn(output_col, F.col("earlier") + local_total)
        .drop("range", "earlier")
    )
