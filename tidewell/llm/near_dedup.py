"""Near-duplicate detection using MinHash with bottom-k sketches.

1. Compute a sketch for every document, and collapse documents with identical shingle sets into one representative.
2. Build an inverted index on the sketch values to find overlapping documents. Near duplicates share many values, so
   each document is left out of the posting lists of its most frequent ones (prefix filtering). This prevents shared
   boilerplate from generating candidates.
3. A posting list larger than a block holds documents that the sketches are too coarse to distinguish. Re-index those
   on their full shingle sets, where only the documents close to their common text remain candidates.
4. Assign each document to a candidate group (``family``), keyed by the smallest row hash across its posting lists.
   Compare each group in blocks, replicating its most typical member, the representative (``head``), to every block.
   Pairs are prefiltered on the sketch of their union and verified on the full shingle sets.
5. Compare the remaining candidates in a second pass: documents that share a posting list across two groups, and the
   members of a large group that were not connected to its representative, against all the other members. Each
   comparison (``meeting``) has a host side and a guest side.

Candidate pairs are never materialized as rows. A block emits one edge per document, so the cost of a cluster of
edited copies of one text is linear in its size.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewell.llm.bottom_k import NearDuplicateMatcher, SimilarityConfig, shingle_hashes
from tidewell.llm.components import connected_components
from tidewell.llm.documents import doc_id, select_unique_documents, row_hash, text_bytes
from tidewell.llm.skew import find_hot_keys, salted_join, summarize_by_key
from tidewell.llm.tasks import map_groups, map_texts
from tidewell.sources.storage import materialize, temporary_stages

# Minimum cost of a document, in shingles. This also bounds the number of documents per block.
LEAST_LOAD = 256

_LINKS = "doc_id long, linked_id long, row_hash long, n_shingles long, family long, with_host boolean, is_split boolean"


class _BlockMember(NamedTuple):
    doc_id: int
    row_hash: int
    is_host: bool
    n_shingles: int
    meeting: list[int]
    host_block: int
    guest_block: int
    guest_blocks: int
    text: bytes


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` for each row.

    Documents without words never match. Neither do rows with a null id, which are kept and get a null component.
    Rows with the same id are reported separately but share their edges and component.
    A task holds about twice ``block_shingles`` words in memory at a time, or its longest documents if larger.
    """
    return _with_components(docs, similarity, block_shingles).drop("row_hash")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 17,
) -> DataFrame:
    """Deduplicate to the smallest id in each ``find_near_duplicates`` component, keeping one row if that id repeats."""
    return select_unique_documents(
        docs, _with_components(docs, similarity, block_shingles).filter("kept")
    )


def _with_components(
    docs: DataFrame, similarity: SimilarityConfig, block_shingles: int
) -> DataFrame:
    texts = docs.select(doc_id(), row_hash(), text_bytes())
    with temporary_stages(docs.sparkSession) as persist_result:
        sketches = materialize(
            _compute_sketches(texts, similarity.width, similarity.sketch_size)
        )
        eligible = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        representative = F.min(
            F.struct("doc_id", "row_hash", "n_shingles", "sketch")
        ).alias("first")
        unique_sets = eligible.groupBy("digest").agg(
            representative, F.count("*").alias("count")
        )
        unique_sets = materialize(unique_sets.select("digest", "count", "first.*"))

        duplicate_sets = unique_sets.filter(F.col("count") > 1).select(
            "digest", F.col("doc_id").alias("linked_id")
        )
        exact_edges = salted_join(
            eligible.select("digest", "doc_id"),
            duplicate_sets,
            "digest",
            find_hot_keys(unique_sets, "digest"),
            "doc_id",
        )
        near_edges = _find_duplicate_edges(
            unique_sets, texts, similarity, block_shingles
        )
        components = connected_components(
            near_edges.unionByName(exact_edges.drop("digest"))
        ).toDF("doc_id", "component")

        component_id = F.coalesce("component", "doc_id")
        result_columns = {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("doc_id")),
        }
        joined = sketches.select("doc_id", "row_hash", "n_shingles").join(
            components, "doc_id", "left"
        )
        return persist_result(joined.withColumns(result_columns).drop("component"))


def _compute_sketches(texts: DataFrame, width: int, size: int | None) -> DataFrame:
    def sketch_batch(batch: list[bytes]) -> Iterator[tuple]:
        for text in batch:
            hashes = shingle_hashes(text.lower().split(), width)
            yield len(hashes), hashlib.sha256(hashes).digest(), hashes[:size]

    sketch_struct = map_texts(
        F.col("text"),
        sketch_batch,
        "n_shingles long, digest binary, sketch array<long>",
    )
    return texts.select("doc_id", "row_hash", sketch_struct.alias("found")).select(
        "doc_id", "row_hash", "found.*"
    )


def _find_duplicate_edges(
    sketches: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return the (``doc_id``, ``linked_id``) edges that connect near-duplicate shingle sets."""
    sketch_postings = _sketch_postings(
        sketches, F.lit(similarity.least_shared())[F.size("sketch")]
    )
    texts = materialize(
        texts.join(sketch_postings, "row_hash", "semi").dropDuplicates(
            ["row_hash", "doc_id"]
        )
    )

    is_oversized = F.col("load") > block_shingles
    full_sets = materialize(
        _compute_sketches(
            texts.join(sketch_postings.filter(is_oversized), "row_hash", "semi"),
            similarity.width,
            None,
        )
    )
    postings = sketch_postings.filter(~is_oversized).union(
        _shingle_postings(full_sets, similarity)
    )
    postings = materialize(
        postings.select("value", "first", "row_hash", "n_shingles", "typical")
    )
    return _compare_candidate_groups(
        postings, texts, NearDuplicateMatcher(similarity), block_shingles
    )


def _comparison_cost() -> Column:
    return F.greatest("n_shingles", F.lit(LEAST_LOAD))


def _sketch_postings(sketches: DataFrame, min_overlap: Column) -> DataFrame:
    """Build prefix-filtered postings, given the number of sketch values a document must share with a match.

    Values are ranked by descending frequency, so if two sketches share n values, the rarest of those has a ``rank``
    of at least n in both. The ``typical`` score grows with the frequency of a document's values. Each posting also
    carries its list's smallest row hash (``first``), smallest shingle count (``shortest``) and total cost (``load``).
    """
    postings = sketches.select(F.explode("sketch").alias("value"), "row_hash")
    value_counts = materialize(
        postings.groupBy("value").count().filter(F.col("count") > 1)
    )
    with_counts = salted_join(
        postings,
        value_counts,
        "value",
        find_hot_keys(value_counts, "value"),
        "row_hash",
    )
    doc_stats = sketches.select(
        "row_hash",
        "n_shingles",
        min_overlap.alias("needed"),
        F.size("sketch").alias("n_values"),
    )
    doc_window = Window.partitionBy("row_hash")
    rank = F.row_number().over(doc_window.orderBy(F.desc("count"), "value"))
    typicality = F.sum("count").over(doc_window) / F.sqrt("n_values")
    ranked = with_counts.join(doc_stats, "row_hash").withColumns(
        {"rank": rank, "typical": typicality}
    )
    filtered = materialize(
        ranked.filter("rank >= needed").select(
            "value", "row_hash", "n_shingles", "rank", "typical"
        )
    )

    aggregates = (
        F.min("row_hash").alias("first"),
        F.min("n_shingles").alias("shortest"),
        F.sum(_comparison_cost()).alias("load"),
    )
    list_stats = summarize_by_key(filtered, "value", *aggregates).filter(
        F.col("count") > 1
    )
    return salted_join(
        filtered, list_stats, "value", find_hot_keys(list_stats, "value"), "row_hash"
    )


def _shingle_postings(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build postings over full shingle sets, where ranks give an exact bound on overlap (Xiao et al., 2008).

    Matching sets of sizes a and b share at least (a + b) * t / (1 + t) shingles. A posting is therefore dropped if
    its rank is too low to reach that overlap even with the shortest document in its list.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    postings = _sketch_postings(
        shingle_sets, F.floor(F.col("n_shingles") * numerator / denominator)
    )
    combined_size = F.col("n_shingles") + F.col("shortest")
    return postings.filter(
        F.col("rank").cast("long") * (numerator + denominator)
        >= combined_size * numerator
    )


def _compare_candidate_groups(
    postings: DataFrame,
    texts: DataFrame,
    matcher: NearDuplicateMatcher,
    block_shingles: int,
) -> DataFrame:
    """Find edges within each candidate group, then among the candidates that the first pass did not cover."""
    doc_aggregates = (F.max(name).alias(name) for name in ("n_shingles", "typical"))
    members = summarize_by_key(
        postings, "row_hash", F.min("first").alias("family"), *doc_aggregates
    )

    def assign_side(
        df: DataFrame, other_group_col: str, is_host: Column | bool
    ) -> DataFrame:
        comparison_key = F.array_sort(F.array("family", other_group_col)).alias(
            "meeting"
        )
        return df.select(
            comparison_key, F.lit(is_host).alias("is_host"), "row_hash", "n_shingles"
        )

    representatives = members.groupBy("family").agg(
        F.max(F.struct("typical", "row_hash", "n_shingles")).alias("head")
    )
    first_pass = assign_side(
        representatives.select("family", "head.*"), "family", True
    ).union(assign_side(members, "family", False))
    first_pass = _compare_blocks(
        _with_block_counts(first_pass, block_shingles), texts, matcher
    )

    split_group_members = (
        first_pass.filter("is_split")
        .select("family", "row_hash", "n_shingles", "with_host")
        .distinct()
    )
    group_postings = postings.join(members.select("row_hash", "family"), "row_hash")
    value_groups = group_postings.select(
        "value", F.col("family").alias("other")
    ).distinct()
    shared_values = value_groups.withColumn(
        "families", F.count("*").over(Window.partitionBy("value"))
    ).filter("families > 1")
    hot_keys = find_hot_keys(summarize_by_key(postings, "value"), "value")
    cross_group = salted_join(
        group_postings, shared_values, "value", hot_keys, "row_hash"
    ).filter(F.col("family") != F.col("other"))
    remaining_candidates = (
        assign_side(cross_group, "other", F.col("family") < F.col("other"))
        .distinct()
        .union(
            assign_side(split_group_members.filter(~F.col("with_host")), "family", True)
        )
        .union(assign_side(split_group_members, "family", False))
    )
    second_pass = _compare_blocks(
        _with_block_counts(materialize(remaining_candidates), block_shingles),
        texts,
        matcher,
    )
    return first_pass.union(second_pass).select("doc_id", "linked_id")


def _with_block_counts(candidates: DataFrame, block_shingles: int) -> DataFrame:
    """Add the ``host_blocks`` and ``guest_blocks`` counts, dropping comparisons in which either side is empty."""

    def count_blocks(on_side: Column) -> Column:
        return F.least(
            F.count_if(on_side),
            F.ceil(F.sum(F.when(on_side, _comparison_cost())) / block_shingles),
        )

    is_host = F.col("is_host")
    block_counts = summarize_by_key(
        candidates,
        "meeting",
        count_blocks(is_host).alias("host_blocks"),
        count_blocks(~is_host).alias("guest_blocks"),
    )
    block_counts = block_counts.filter("host_blocks > 0 AND guest_blocks > 0")
    return salted_join(
        candidates,
        block_counts,
        "meeting",
        find_hot_keys(block_counts, "meeting"),
        "row_hash",
    )


def _compare_blocks(
    candidates: DataFrame, texts: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Match the host side of each comparison against its guest side. A task handles one pair of blocks at a time."""

    def explode_block_ids(on_side: Column, block_count_col: str) -> Column:
        hashed_block = F.array(F.pmod(F.xxhash64("row_hash"), block_count_col))
        return F.explode(
            F.when(on_side, hashed_block).otherwise(
                F.sequence(F.lit(0), F.col(block_count_col) - 1)
            )
        )

    def match_block_pair(rows: list[tuple]) -> Iterator[tuple]:
        members = sorted(map(_BlockMember._make, rows))
        # Deduplicate documents that are on both sides. The host row sorts last, so it is the one kept.
        members = list(
            {(member.doc_id, member.row_hash): member for member in members}.values()
        )
        groups = matcher.groups([member.text for member in members]).tolist()
        groups_with_host = {
            group for group, member in zip(groups, members) if member.is_host
        }
        for group, member in zip(groups, members):
            group_info = (
                member.meeting[0],
                group in groups_with_host,
                member.guest_blocks > 1,
            )
            yield member.doc_id, members[
                group
            ].doc_id, member.row_hash, member.n_shingles, *group_info

    with_blocks = candidates.join(texts, "row_hash").withColumn(
        "host_block", explode_block_ids(F.col("is_host"), "host_blocks")
    )
    with_blocks = with_blocks.withColumn(
        "guest_block", explode_block_ids(~F.col("is_host"), "guest_blocks")
    )
    return materialize(
        map_groups(
            with_blocks.select(*_BlockMember._fields),
            ["meeting", "host_block", "guest_block"],
            match_block_pair,
            _LINKS,
        )
    )
