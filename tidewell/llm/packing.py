"""Pack tokenized documents into training sequences using shortest-pack-first histogram packing (Krell et al., 2021).

The plan is computed from the length histogram alone, so its cost depends on the sequence length rather than the
corpus size. Chunks are then joined to the plan by their rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.skew import with_running_total
from tidewell.llm.tokens import ID_TYPE
from tidewell.sources.storage import materialize

# Target size and maximum number of the hash buckets used to rank chunks of the same length.
PIECES_PER_BUCKET = 128
MAX_BUCKETS = 1 << 16


class PackingPattern(NamedTuple):
    """A range of ``count`` identically packed sequences starting at id ``first``, each holding ``used`` tokens."""

    used: int
    first: int
    count: int


class Placement(NamedTuple):
    """A range of ``count`` sequences starting at id ``first``, each assigned ``repeats`` chunks from ``offset``."""

    first: int
    count: int
    offset: int
    repeats: int


def split_into_chunks(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split the ``ids`` from ``tokenize`` into full-length chunks and a remainder. Documents that fit are not split.

    Each chunk has doc_id, start (its token offset in the document), length, doc_tokens and ids.
    """
    bytes_per_id = ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        n_tokens = (F.length(ids) / bytes_per_id).cast("long")
        return F.transform(
            F.sequence(F.lit(0), n_tokens - 1, F.lit(capacity)),
            lambda start: F.struct(
                start.alias("start"),
                F.least(n_tokens - start, F.lit(capacity)).alias("length"),
                n_tokens.alias("doc_tokens"),
                F.substring(
                    ids, (start * bytes_per_id + 1).cast("int"), capacity * bytes_per_id
                ).alias("ids"),
            ),
        )

    # Spark copies a binary column on every read. Pass it as a lambda argument to avoid one copy per chunk.
    return tokenized.select(
        "doc_id", F.inline(F.flatten(F.transform(F.array("ids"), split_ids)))
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Assign each chunk from ``split_into_chunks`` a ``sequence_id`` and an ``offset``, both contiguous from 0.

    Other columns are passed through, so drop or hash the ids first if only the layout is needed. Every chunk gets its
    own position, including those from duplicate rows and null ids, and an empty text is a one-token chunk. Chunks of
    equal length are placed in an order that depends only on their document and start.
    """
    spark = chunks.sparkSession
    chunk_rows = materialize(
        chunks.select("doc_id", "start", "length", F.struct("*").alias("piece"))
    )
    histogram = dict(
        chunk_rows.groupBy(F.least("length", F.lit(capacity + 1))).count().collect()
    )
    plan = plan_packing(histogram, capacity)

    strides = {
        length: -(-histogram[length] // len(placements))
        for length, placements in plan.items()
    }
    length_lookup = [
        (
            length,
            strides[length],
            min(MAX_BUCKETS, -(-histogram[length] // PIECES_PER_BUCKET)),
        )
        for length in plan
    ]
    length_lookup = spark.createDataFrame(
        _table(length_lookup, ["length", "stride", "piles"])
    )
    placement_lookup = list(_placements_by_rank_bucket(plan, strides))
    placement_lookup = spark.createDataFrame(
        _table(
            placement_lookup, ["length", "stretch", "first_rank", *Placement._fields]
        )
    )

    hash_bucket = F.pmod(F.xxhash64("doc_id", "start"), "piles")
    chunk_rows = chunk_rows.join(F.broadcast(length_lookup), "length")
    ranked = with_running_total(
        chunk_rows,
        "number",
        F.lit(1),
        ["length"],
        hash_bucket,
        ["doc_id", "start", "piece"],
    )
    ranked = ranked.withColumn("rank", F.col("number") - 1).withColumn(
        "stretch", F.expr("rank div stride")
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    joined = ranked.join(
        F.broadcast(placement_lookup), ["length", "stretch"]
    ).withColumn("turn", relative_rank)
    return joined.filter(
        (F.col("turn") >= 0) & (F.col("turn") < F.col("count") * F.col("repeats"))
    ).select(
        *(
            F.col("piece")[name].alias(name)
            for name in chunks.columns
            if name not in ("sequence_id", "offset")
        ),
        (F.col("first") + F.col("turn") % F.col("count")).alias("sequence_id"),
        (F.col("offset") + F.expr("turn div count") * F.col("length")).alias("offset"),
    )


def assemble(packed: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Concatenate packed chunks in offset order into sequences with ``sequence_id``, ``n_tokens`` and ``ids``.

    A sequence is padded to the capacity, unless its length is a power of two.
    """
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    concatenated = F.aggregate(
        sorted_chunks, F.lit(b""), lambda acc, chunk: F.concat(acc, chunk)
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated.alias("ids")
    )
    padded = F.rpad(
        "ids", capacity * ID_TYPE.itemsize, F.lit(np.array([pad_id], ID_TYPE).tobytes())
    )
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


def plan_packing(
    histogram: Mapping[int, int], capacity: int
) -> dict[int, list[Placement]]:
    """Compute the placements for each chunk length, assigning the longest chunks first to the shortest packs.

    Each length adds at most two patterns, and a pattern has fewer than ``sqrt(2 * capacity)`` distinct lengths. This
    bounds the size of the plan regardless of the counts.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    patterns: list[PackingPattern] = []
    plan, n_sequences = {}, 0
    for length, remaining in sorted(histogram.items(), reverse=True):
        placements: dict[int, Placement] = {}
        while remaining and patterns and patterns[0].used + length <= capacity:
            used, first, count = heapq.heappop(patterns)
            previous = placements.get(first, Placement(first, count, used, 0))
            n_filled = min(count, remaining)
            placements[first] = Placement(
                first, n_filled, previous.offset, previous.repeats + 1
            )
            heapq.heappush(patterns, PackingPattern(used + length, first, n_filled))
            if n_filled < count:
                placements[first + n_filled] = Placement(
                    first + n_filled,
                    count - n_filled,
                    previous.offset,
                    previous.repeats,
                )
                heapq.heappush(
                    patterns, PackingPattern(used, first + n_filled, count - n_filled)
                )
            remaining -= n_filled
        while remaining:
            # No existing pack has room, so fill each new pack with as many chunks of this length as fit.
            repeats = min(capacity // length, remaining)
            count = remaining // repeats
            placements[n_sequences] = Placement(n_sequences, count, 0, repeats)
            heapq.heappush(
                patterns, PackingPattern(repeats * length, n_sequences, count)
            )
            n_sequences = n_sequences + count
            remaining = remaining - count * repeats
        plan[length] = [
            placement for placement in placements.values() if placement.repeats
        ]
    return plan


def _placements_by_rank_bucket(
    plan: Mapping[int, list[Placement]], strides: Mapping[int, int]
) -> Iterator[tuple]:
    """Yield each placement once per rank bucket it overlaps, so that the range lookup can use an equi-join."""
    for length, placements in plan.items():
        start_rank = 0
        for placement in placements:
            end_rank = start_rank + placement.count * placement.repeats
            for rank_bucket in range(
                start_rank // strides[length], (end_rank - 1) // strides[length] + 1
            ):
                yield length, rank_bucket, start_rank, *placement
            start_rank = end_rank


def _table(rows: list[tuple], columns: list[str]) -> pa.Table:
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(columns)).T), names=columns
    )
