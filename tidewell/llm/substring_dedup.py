"""Remove passages that occur in an earlier document, using a prefix-partitioned word-level suffix tree.

The full tree is never built on one node (Phoophakdee and Zaki, 2007). Variable-length prefixes partition the sampled
suffixes into groups that fit in memory. A task builds each group's subtree and extracts the maximal repeats from
its sufficiently deep internal nodes.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewell.llm.sampled_suffixes import (
    GROUP_SUFFIXES,
    Search,
    between,
    merge_spans,
    with_repeat_bounds,
)
from tidewell.llm.suffix_tree import maximal_repeats
from tidewell.llm.tasks import map_rows

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start:long,end:long>>, text binary"


def remove_repeated_passages(
    docs: DataFrame, words: int = 50, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every passage of ``words`` consecutive words that also occurs in a document with a smaller ``doc_id``.

    Returns, per row: doc_id, n_words, n_removed, the ``removed`` spans (zero-based word offsets, end exclusive) and
    the remaining ``text``, joined with single spaces. Passages are matched exactly against the original input.

    Repeats within one document are ignored, and texts shorter than ``words`` keep all their words. Duplicate rows
    are treated as one document and get the same result. Null ids sort last, and different texts with the same id
    are ordered by hash. Each subtree has at most ``group_suffixes`` leaves.
    """
    search = Search(words, True, bytes.split, b" ".join, _hash_words, maximal_repeats)
    cleaned = map_rows(
        with_repeat_bounds(docs, search, group_suffixes),
        _remove_repeats,
        _RESULT_SCHEMA,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _hash_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _remove_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, bounds in rows:
        words, spans = text.split(), merge_spans(bounds)
        cleaned_text = b" ".join(chain.from_iterable(between(words, spans)))
        yield doc_id, len(words), sum(
            end - start for start, end in spans
        ), spans, cleaned_text
