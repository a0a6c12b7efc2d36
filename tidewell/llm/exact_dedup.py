"""Exact deduplication using an extendible hash index in shared storage (Fagin et al., 1979).

A text's *key* is its 64-bit hash. The key's leading bits select a slot in the *directory*, which maps to a bucket.
A bucket over capacity is split on the next bit, doubling the directory if the bucket is already at global depth.
Each bucket therefore covers a key range and is processed by one task, which resolves hash collisions by chaining,
compares texts byte for byte, and writes the bucket's file with one entry per distinct text.

Splitting cannot separate duplicates of the same text, so hot keys are salted across overflow pages handled by
other tasks. The entries of those pages are then merged level by level.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewell.llm.documents import doc_id, select_unique_documents, row_hash, text_bytes
from tidewell.llm.skew import find_hot_keys, salted_join, with_shard_count
from tidewell.llm.tasks import map_rows
from tidewell.session import default_settings
from tidewell.sources import storage

# The directory is broadcast, so it is capped at 2 ** MOST_DEPTH slots. Beyond that, buckets grow instead.
MOST_DEPTH = 20
BUCKET_BYTES = 16 << 20
ROW_OVERHEAD_BYTES = 64
PAGES_PER_MERGE = 256

_DIRECTORY = "slot long, bucket long"
_ENTRIES = "key long, bucket long, shards long, text binary, keep_id long, group_size long, members array<long>"


@dataclass(frozen=True)
class TextIndex:
    """Hash index of a corpus's distinct texts, stored in ``folder``. Open it with the ``hasher`` that built it."""

    spark: SparkSession
    folder: str
    hasher: Callable[[Column], Column] = F.xxhash64

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
        hasher: Callable[[Column], Column] = F.xxhash64,
    ) -> "TextIndex":
        """Index the documents in a new folder, by default in the session's shared storage."""
        spark = docs.sparkSession
        index = cls(spark, folder or storage.work_folder(spark, "text-index"), hasher)
        rows = index._keyed(docs)
        size_bytes = F.sum(F.length("text") + ROW_OVERHEAD_BYTES).alias("bytes")
        with storage.temporary_stages(spark), default_settings(
            spark, storage.STAGE_SETTINGS
        ):
            key_stats = storage.materialize(
                rows.groupBy("key").agg(F.count("*").alias("count"), size_bytes)
            )
            hot_keys = find_hot_keys(key_stats, "key")
            key_stats = with_shard_count(key_stats, "key", hot_keys)
            total_bytes, max_pages = (
                value or 1
                for value in key_stats.agg(F.sum("bytes"), F.max("shards")).first()
            )
            min_buckets = -(-total_bytes // bucket_bytes)

            buckets = build_hash_directory(
                _bytes_per_slot(
                    key_stats, min(MOST_DEPTH, min_buckets.bit_length() + 2)
                ),
                bucket_bytes,
            )
            directory = pa.table({"slot": np.arange(len(buckets)), "bucket": buckets})
            spark.createDataFrame(directory).coalesce(1).write.parquet(
                f"{index.folder}/directory"
            )

            rows = with_shard_count(
                index._with_bucket(rows), "key", hot_keys
            ).withColumn("copies", F.lit(1))
            index._write_levels(
                rows,
                max(int(buckets[-1]) + 1, min(min_buckets, 1 << MOST_DEPTH)),
                max_pages,
            )
        return index

    def extended(
        self,
        docs: DataFrame,
        folder: str | None = None,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> "TextIndex":
        """Build an index in a new folder from this index's rows plus ``docs``. The original corpus is not needed.

        Hashing spreads any sizeable batch over all buckets, so every bucket is rewritten and those over capacity are
        split. This index is not modified. Rows that are already indexed are counted again, like any duplicate row.
        """
        existing_docs, new_docs = (
            df.select(doc_id(), text_bytes()) for df in (self.groups(), docs)
        )
        return self.build(
            existing_docs.union(new_docs), folder, bucket_bytes, self.hasher
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text`` for each indexed row."""
        merged = None
        for entries in reversed(self._levels()):
            if merged is not None:
                overflow = (
                    entries.filter(F.col("shards") > 1)
                    .drop("group_size")
                    .withColumnRenamed("keep_id", "doc_id")
                )
                resolved = (
                    overflow.withColumn("member", _member_key())
                    .join(merged, "member")
                    .select(*entries.columns)
                )
                entries = entries.filter(F.col("shards") == 1).unionByName(resolved)
            rows = entries.select(
                F.explode("members").alias("doc_id"), "keep_id", "group_size", "text"
            )
            merged = rows.select(
                _member_key().alias("member"), "keep_id", "group_size"
            ).distinct()
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        return rows.select(
            "doc_id", "keep_id", "group_size", is_kept, F.col("text").cast("string")
        )

    def find(self, docs: DataFrame) -> DataFrame:
        """Look up ``docs`` by text and return ``doc_id``, ``keep_id`` and ``group_size`` for each match.

        Only the buckets that their keys map to are read.
        """
        probes = self._with_bucket(self._keyed(docs))
        key_counts = storage.materialize(probes.groupBy("bucket", "key").count())
        buckets = [
            bucket for (bucket,) in key_counts.select("bucket").distinct().collect()
        ]
        entries = self.spark.read.schema(_ENTRIES).parquet(*self._level_folders())
        entries = entries.filter((F.col("shards") == 1) & F.col("bucket").isin(buckets))
        indexed_texts = entries.select(
            "key", F.col("text").alias("stored"), "keep_id", "group_size"
        )
        candidates = salted_join(
            probes, indexed_texts, "key", find_hot_keys(key_counts, "key"), "doc_id"
        )
        return candidates.filter(F.col("text") == F.col("stored")).select(
            "doc_id", "keep_id", "group_size"
        )

    def _keyed(self, docs: DataFrame) -> DataFrame:
        return docs.select(doc_id(), text_bytes()).withColumn(
            "key", self.hasher(F.col("text")).cast("long")
        )

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        directory = self.spark.read.schema(_DIRECTORY).parquet(
            f"{self.folder}/directory"
        )
        depth = directory.count().bit_length() - 1
        return (
            rows.withColumn("slot", _slot(depth))
            .join(F.broadcast(directory), "slot")
            .drop("slot")
        )

    def _write_levels(
        self, rows: DataFrame, n_partitions: int, max_pages: int, level: int = 0
    ) -> None:
        """Write this level's entries, then recursively merge any keys that span multiple pages."""
        page = F.pmod(F.xxhash64("doc_id", F.lit(level)), "shards").alias("page")
        salted = rows.select(
            "key", "bucket", "shards", page, "doc_id", "copies", "text"
        )
        partitioned = salted.repartitionById(
            n_partitions,
            F.pmod(F.col("bucket") + F.col("page"), F.lit(n_partitions)).cast("int"),
        )
        folder = f"{self.folder}/buckets/level-{level}"
        entries = map_rows(
            partitioned.sortWithinPartitions("key", "page"),
            _group_texts_in_partition,
            _ENTRIES,
        )
        entries.write.parquet(folder, compression="zstd")
        if max_pages > 1:
            overflow = (
                self.spark.read.schema(_ENTRIES)
                .parquet(folder)
                .filter(F.col("shards") > 1)
            )
            overflow = overflow.withColumnsRenamed(
                {"keep_id": "doc_id", "group_size": "copies"}
            )
            overflow = overflow.withColumn(
                "shards", F.ceil(F.col("shards") / PAGES_PER_MERGE)
            )
            self._write_levels(
                overflow,
                -(-n_partitions // 16),
                -(-max_pages // PAGES_PER_MERGE),
                level + 1,
            )

    def _level_folders(self) -> list[str]:
        return [
            f"{self.folder}/buckets/{name}"
            for name in storage.list_names(self.spark, f"{self.folder}/buckets")
        ]

    def _levels(self) -> list[DataFrame]:
        return [
            self.spark.read.schema(_ENTRIES).parquet(folder)
            for folder in self._level_folders()
        ]


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents with byte-identical text. See ``TextIndex.groups`` for the output columns.

    A group's ``keep_id`` is its largest ``doc_id``, with null ids sorting lowest. Null and empty texts form one
    group. Every input row is returned and counted, including duplicate rows.
    """
    return TextIndex.build(docs).groups()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping exactly one row with the largest ``doc_id``, even if that row is repeated."""
    return select_unique_documents(
        docs, find_exact_duplicates(docs).filter("kept").select("doc_id", row_hash())
    )


def build_hash_directory(prefix_bytes: np.ndarray, capacity: int) -> np.ndarray:
    """Return the bucket id of each slot, given the byte count of each key prefix at the maximum depth.

    The directory starts with two buckets, and buckets are numbered in key order.
    """
    global_depth = 1
    local_depths = np.ones(2, np.int64)
    while len(local_depths) < len(prefix_bytes):
        needs_split = (local_depths == global_depth) & (
            prefix_bytes.reshape(len(local_depths), -1).sum(axis=1) > capacity
        )
        if not needs_split.any():
            break
        global_depth = global_depth + 1
        local_depths = np.repeat(local_depths + needs_split, 2)
    is_bucket_start = (
        np.arange(len(local_depths)) % (1 << (global_depth - local_depths)) == 0
    )
    return np.cumsum(is_bucket_start) - 1


def _slot(depth: int) -> Column:
    return F.shiftrightunsigned("key", 64 - depth)


def _member_key() -> Column:
    """Return the join key that matches an overflow page's entry to a member in the next level."""
    return F.struct("doc_id", F.sha2("text", 256).alias("digest"))


def _bytes_per_slot(key_stats: DataFrame, depth: int) -> np.ndarray:
    """Return the byte count of each key prefix, excluding overflow pages."""
    slot_bytes = (
        key_stats.groupBy(_slot(depth))
        .agg(F.sum(F.col("bytes") / F.col("shards")))
        .toArrow()
    )
    return np.bincount(slot_bytes[0].to_numpy(), slot_bytes[1].to_numpy(), 1 << depth)


def _group_texts_in_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Group identical texts in a partition sorted by key and page, buffering one key's collision chain at a time."""
    for (key, bucket, shards, _), key_rows in groupby(rows, lambda row: row[:4]):
        chain: list[tuple[bytes, list, list]] = []
        for *_, member_id, copies, text in key_rows:
            entry = next((entry for entry in chain if entry[0] == text), None)
            if entry is None:
                chain.append(entry := (text, [], []))
            entry[1].append(member_id)
            entry[2].append(copies)
        for text, member_ids, copies in chain:
            keep_id = max(
                (member_id for member_id in member_ids if member_id is not None),
                default=None,
            )
            yield key, bucket, shards, text, keep_id, sum(copies), member_ids
