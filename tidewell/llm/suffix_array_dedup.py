"""Remove long duplicate byte substrings using a sparse suffix array (based on Lee et al., 2022).

The array is partitioned into buckets of suffixes that share a prefix. A task sorts each bucket with deep-shallow
sort and finds repeats from the longest common prefixes (LCP) of adjacent suffixes.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tidewell.llm.deep_shallow import common_prefix_length, sort_suffixes
from tidewell.llm.sampled_suffixes import (
    GROUP_SUFFIXES,
    Search,
    Suffix,
    between,
    merge_spans,
    with_repeat_bounds,
)
from tidewell.llm.tasks import map_rows

_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start:long,end:long>>, kept binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs at another position in the corpus.

    Returns, per row: doc_id, n_bytes, n_removed, the merged ``removed`` spans (zero-based UTF-8 byte offsets, end
    exclusive) and the ``kept`` bytes. A span may split a multi-byte character. Matching uses the original input.

    All occurrences are removed, including the first and overlapping ones within a document. Matches never cross
    document boundaries, and texts shorter than ``length`` are unchanged. Ids are ignored and may be null or repeated;
    duplicate rows count as repeats of each other. Each bucket has at most ``group_suffixes`` suffixes.
    """
    search = Search(length, False, bytes, bytes, _byte_codes, _find_repeats)
    return map_rows(
        with_repeat_bounds(docs, search, group_suffixes),
        _remove_repeats,
        _RESULT_SCHEMA,
    )


def _byte_codes(text: bytes) -> np.ndarray:
    return np.frombuffer(text, np.uint8)


def _find_repeats(suffixes: list[Suffix], least: int) -> Iterator[tuple[int, int, int]]:
    """Yield the index and left and right match lengths of each suffix in a repeat of at least ``least`` bytes.

    Suffixes in an LCP interval already match to the right. Once they are sorted by left context, each suffix's
    longest left match is with an adjacent suffix.
    """
    rights = [suffix.symbols for suffix in suffixes]
    lefts = [suffix.before for suffix in suffixes]
    suffix_array = sort_suffixes(rights)
    lcp_array = [
        common_prefix_length(rights[i], rights[j]) for i, j in pairwise(suffix_array)
    ]
    for depth, start, end in _lcp_intervals(lcp_array):
        candidates = [
            index
            for index in suffix_array[start:end]
            if len(lefts[index]) + depth >= least
        ]
        sorted_by_left = [
            candidates[pos]
            for pos in sort_suffixes([lefts[index] for index in candidates])
        ]
        for i, j in pairwise(sorted_by_left):
            left_length = common_prefix_length(lefts[i], lefts[j])
            if left_length + depth >= least:
                yield from ((i, left_length, depth), (j, left_length, depth))


def _lcp_intervals(lcp_array: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield ``(depth, start, end)`` for each maximal suffix array interval with a common prefix of that depth."""
    stack = [(0, 0)]
    for pos, depth in enumerate([*lcp_array, 0]):
        start = pos
        while stack[-1][0] > depth:
            interval_depth, start = stack.pop()
            yield interval_depth, start, pos + 1
        if stack[-1][0] < depth:
            stack.append((depth, start))


def _remove_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
    for doc_id, text, bounds in rows:
        spans = merge_spans(bounds)
        cleaned_text = b"".join(between(text, spans))
        yield doc_id, len(text), len(text) - len(cleaned_text), spans, cleaned_text
