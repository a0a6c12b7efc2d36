"""Find every repeated window in a corpus using a sparse sample of its suffixes.

A text is a sequence of symbols (bytes or words), and a *window* is a fixed number of consecutive symbols. A window's
*anchor*, or minimizer, is its n-gram with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003). The
anchor depends only on the window's content, so identical windows have the same anchor at the same offset, and
adjacent windows usually share one. Indexing only the suffixes that start at anchors therefore finds every repeat.
Each suffix is shuffled with its *context*: the text of the windows that selected its anchor. Hashes are used only
for sampling and partitioning; matching compares the actual symbols.

Suffixes are grouped by prefix, initially the anchor n-gram. Groups too large for one task are repeatedly
deduplicated and repartitioned by longer prefixes, up to a full window.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewell.llm.documents import doc_id, row_hash, text_bytes
from tidewell.llm.skew import find_hot_keys, salted_join
from tidewell.llm.tasks import chunk_by_weight, map_groups, map_rows
from tidewell.operators.keyed import split_by_keys
from tidewell.sources.storage import materialize, temporary_stages

GROUP_SUFFIXES = 2048
BRANCHING = 8
WINDOWS_AT_ONCE = 1 << 16
SUFFIXES_AT_ONCE = 1 << 15
# In periodic text a suffix has many positions. This many positions use about as much memory as one extra suffix.
PLACES_PER_SUFFIX = 64

# Rolling hash base: 2 ** 64 divided by the golden ratio. It is odd, so it is invertible modulo 2 ** 64.
_BASE = 0x9E3779B97F4A7C15
_LAST_ID = (1 << 63) - 1
_SAMPLES = "prefix long, order_id long, row_hash long, places array<int>, lead int, context binary"


class Suffix(NamedTuple):
    """A document's ``symbols`` starting at an anchor, with the preceding symbols reversed in ``before``."""

    document: tuple
    before: Sequence
    symbols: Sequence


@dataclass(frozen=True)
class Search:
    """Configuration that defines a repeat and how to search a group of suffixes.

    ``split`` tokenizes text into symbols, ``join`` converts them back, and ``codes`` maps each to an integer. With
    ``spare_first``, a window is a repeat only if it occurs in an earlier document. ``match`` takes distinct suffixes
    in document order and the window size, and yields a suffix index with the left and right match lengths.
    """

    window: int
    spare_first: bool
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]
    codes: Callable[[Sequence], np.ndarray]
    match: Callable[[list[Suffix], int], Iterable[tuple[int, int, int]]]

    @property
    def gram(self) -> int:
        """The anchor n-gram length. Shorter anchors match by chance more often; longer ones give a denser sample."""
        return max(1, self.window // 4)


class _SuffixRecord(NamedTuple):
    """A suffix at offset ``lead`` in a context that occurs at the document positions listed in ``places``.

    A record with a null prefix is a match result instead: ``places`` holds alternating repeat start and end offsets.
    """

    prefix: int | None
    order_id: int
    row_hash: int
    places: list[int]
    lead: int | None = None
    context: bytes | None = None

    @property
    def document(self) -> tuple[int, int]:
        return self.order_id, self.row_hash


def with_repeat_bounds(
    docs: DataFrame, search: Search, group_suffixes: int = GROUP_SUFFIXES
) -> DataFrame:
    """Return each row's ``doc_id``, ``text`` as bytes, and repeat ``bounds`` to pass to ``merge_spans``."""
    if search.window < 1 or group_suffixes < 2:
        raise ValueError("a window needs a symbol, and a group two suffixes")
    order_id = F.coalesce(doc_id(), F.lit(_LAST_ID)).alias("order_id")
    texts = docs.select(doc_id(), order_id, row_hash(), text_bytes())
    with temporary_stages(docs.sparkSession) as keep:
        groups, matches = _partition_by_prefix(
            _sample_suffixes(texts, search), search, group_suffixes
        )
        matches = matches.unionByName(
            map_groups(
                groups, ["prefix"], partial(_find_group_repeats, search), _SAMPLES
            )
        )
        bounds = keep(
            matches.groupBy("order_id", "row_hash").agg(
                F.flatten(F.collect_set("places")).alias("bounds")
            )
        )
    # Force a sort-merge join to avoid a broadcast: the matches grow with the corpus and are larger than on disk.
    return texts.join(bounds.hint("merge"), ["row_hash", "order_id"], "left").select(
        "doc_id", "text", "bounds"
    )


def merge_spans(bounds: Sequence[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans, given as alternating start and end offsets."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(bounds[::2], bounds[1::2])):
        if not merged or start > merged[-1][1]:
            merged.append((start, end))
        elif end > merged[-1][1]:
            merged[-1] = (merged[-1][0], end)
    return merged


def between(symbols: Sequence, spans: Sequence[tuple[int, int]]) -> list[Sequence]:
    """Return the slices of ``symbols`` before, between and after the sorted spans."""
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), len(symbols)]
    return [symbols[start:end] for start, end in zip(starts, ends)]


def _sample_suffixes(texts: DataFrame, search: Search) -> DataFrame:
    """Return the suffixes whose anchor n-gram also occurs as an anchor elsewhere."""
    with temporary_stages(texts.sparkSession) as keep:
        emit_fn = partial(_emit_anchor_grams, search)
        anchors = materialize(
            map_rows(
                texts.select("row_hash", "text"),
                emit_fn,
                "row_hash long, grams array<long>",
            )
        )
        anchors = anchors.select(F.explode("grams").alias("gram"), "row_hash")
        repeated = materialize(
            anchors.groupBy("gram").count().filter(F.col("count") > 1)
        )
        candidates = salted_join(
            anchors,
            repeated.select("gram"),
            "gram",
            find_hot_keys(repeated, "gram"),
            "row_hash",
        )
        candidates = materialize(
            candidates.groupBy("row_hash").agg(F.collect_set("gram").alias("grams"))
        )
        candidate_docs = texts.join(candidates, "row_hash").select(
            "order_id", "row_hash", "text", "grams"
        )
        return keep(
            map_rows(
                candidate_docs,
                lambda rows: _deduplicate_suffix_stream(
                    search, _extract_suffixes(search, rows)
                ),
                _SAMPLES,
            )
        )


def _partition_by_prefix(
    records: DataFrame, search: Search, max_group_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return the suffixes, at most ``max_group_size`` per prefix, and the matches found while partitioning."""
    groups, matches = [], []
    offsets = search.window - search.gram + 1
    while True:
        matches.append(records.filter(F.col("prefix").isNull()))
        suffixes = records.filter(F.col("prefix").isNotNull())
        weight = F.sum(1 + F.floor(F.size("places") / PLACES_PER_SUFFIX)).alias(
            "weight"
        )
        sizes = suffixes.groupBy("prefix").agg(F.count("*").alias("count"), weight)
        oversized = materialize(
            sizes.filter((F.col("count") > 1) & (F.col("weight") > max_group_size))
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, groups, suffixes), reduce(
                DataFrame.unionByName, matches
            )
        candidates, remaining = split_by_keys(suffixes, oversized, ["prefix"])
        joined = salted_join(
            candidates,
            oversized,
            "prefix",
            find_hot_keys(oversized, "prefix"),
            "row_hash",
            "left",
        )
        groups += [
            remaining,
            joined.filter(F.col("count").isNull()).select(*_SuffixRecord._fields),
        ]

        salt = F.pmod(F.xxhash64("row_hash"), F.ceil(F.col("count") / SUFFIXES_AT_ONCE))
        salted = (
            joined.filter(F.col("count").isNotNull())
            .repartition("prefix", salt)
            .sortWithinPartitions("prefix")
        )
        offsets = -(-offsets // BRANCHING)
        records = materialize(
            map_rows(
                salted.select(*_SuffixRecord._fields),
                partial(_extend_suffixes, search, offsets),
                _SAMPLES,
            )
        )


class _AnchorSelector:
    """Selects the anchor of each window, breaking hash ties by leftmost position."""

    def __init__(self, search: Search):
        self._window = search.window
        self._gram = search.gram
        size = WINDOWS_AT_ONCE + search.window
        self._powers = np.full(size, _BASE, np.uint64).cumprod()
        self._inverses = np.full(
            size, pow(_BASE, -1, 1 << 64), np.uint64
        ).cumprod() * np.uint64(_BASE)
        self._positions = np.arange(size, dtype=np.uint64)
        self._position_bits = np.uint64((1 << size.bit_length()) - 1)

    def runs(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield arrays of anchor hash, anchor position, start and end for runs of windows that share an anchor."""
        gram_size = self._gram
        grams_per_window = self._window - self._gram + 1
        for offset in range(0, len(codes) - self._window + 1, WINDOWS_AT_ONCE):
            chunk = codes[offset : offset + WINDOWS_AT_ONCE + self._window - 1]
            sums = np.zeros(len(chunk) + 1, np.uint64)
            (chunk * self._powers[: len(chunk)]).cumsum(out=sums[1:])
            hashes = (sums[gram_size:] - sums[:-gram_size]) * self._inverses[
                : len(sums) - gram_size
            ]
            minima = (hashes & ~self._position_bits) | self._positions[: len(hashes)]
            width = 1
            while width < grams_per_window:
                step = min(width, grams_per_window - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            edges = np.concatenate(
                ([0], (minima[1:] != minima[:-1]).nonzero()[0] + 1, [len(minima)])
            )
            pos = (minima[edges[:-1]] & self._position_bits).view(np.int64)
            yield hashes[pos].view(np.int64), offset + pos, offset + edges[:-1], edges[
                1:
            ] + (offset + self._window - 1)


def _emit_anchor_grams(search: Search, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each document's anchor hashes, listing each once, or up to twice if repeats within a document count."""
    selector = _AnchorSelector(search)
    limit = 1 if search.spare_first else 2
    for doc_hash, text in rows:
        if gram_batches := [
            grams for grams, *_ in selector.runs(search.codes(search.split(text)))
        ]:
            grams = np.sort(np.concatenate(gram_batches))
            yield doc_hash, np.concatenate(
                (grams[:limit], grams[limit:][grams[limit:] != grams[:-limit]])
            )


def _extract_suffixes(search: Search, rows: Iterator[tuple]) -> Iterator[_SuffixRecord]:
    selector = _AnchorSelector(search)
    for order_id, doc_hash, text, grams in rows:
        symbols = search.split(text)
        repeated_grams = set(grams)
        for runs in selector.runs(search.codes(symbols)):
            for gram, pos, start, end in zip(*(column.tolist() for column in runs)):
                if gram in repeated_grams:
                    yield _SuffixRecord(
                        gram,
                        order_id,
                        doc_hash,
                        [start],
                        pos - start,
                        search.join(symbols[start:end]),
                    )


def _extend_suffixes(
    search: Search, offsets: int, rows: Iterator[tuple]
) -> Iterator[_SuffixRecord]:
    """Split each suffix into new ones covering up to ``offsets`` windows each. Fewer windows give a longer prefix.

    A window's new suffix depends only on the old suffix's offset within it, so identical windows stay in one group.
    """

    def split(record: _SuffixRecord) -> Iterator[_SuffixRecord]:
        symbols = search.split(record.context)
        for pos in range(record.lead, -1, -offsets):
            first, last = max(pos - offsets + 1, 0), min(
                pos, len(symbols) - search.window
            )
            if first <= last:
                prefix = (
                    xxh3_64_intdigest(
                        search.join(symbols[pos : pos + search.window - offsets + 1])
                    )
                    >> 1
                )
                positions = [start + first for start in record.places]
                context = symbols[first : last + search.window]
                yield _SuffixRecord(
                    prefix,
                    record.order_id,
                    record.row_hash,
                    positions,
                    pos - first,
                    search.join(context),
                )

    deduped = _deduplicate_suffix_stream(search, map(_SuffixRecord._make, rows))
    return _deduplicate_suffix_stream(
        search,
        (
            new
            for old in deduped
            for new in ([old] if old.prefix is None else split(old))
        ),
    )


def _deduplicate_suffix_stream(
    search: Search, records: Iterator[_SuffixRecord]
) -> Iterator[_SuffixRecord]:
    def get_weight(record: _SuffixRecord) -> int:
        return min(
            1 + len(record.places) // PLACES_PER_SUFFIX, SUFFIXES_AT_ONCE // BRANCHING
        )

    for chunk in chunk_by_weight(records, get_weight, SUFFIXES_AT_ONCE):
        for results in _deduplicate_suffixes(search, chunk):
            yield from results


def _deduplicate_suffixes(
    search: Search, records: Iterable[_SuffixRecord]
) -> tuple[list[_SuffixRecord], list[_SuffixRecord]]:
    """Return suffixes deduplicated by context, keeping the earliest document's, and matches for the duplicates."""
    groups = defaultdict(list)
    distinct = []
    matches = []
    for record in records:
        (
            matches
            if record.prefix is None
            else groups[record.prefix, record.lead, record.context]
        ).append(record)
    bounds = defaultdict(list)
    for (prefix, lead, context), duplicates in groups.items():
        if len(duplicates) == 1:
            distinct.append(duplicates[0])
            continue
        length = len(search.split(context))
        first_doc = min(dup.document for dup in duplicates)
        positions = set()
        for dup in duplicates:
            if dup.document == first_doc:
                positions.update(dup.places)
            if dup.document != first_doc or not search.spare_first:
                bounds[dup.document] += _span_bounds(dup.places, 0, length)
        distinct.append(
            _SuffixRecord(prefix, *first_doc, sorted(positions), lead, context)
        )
    for document, doc_bounds in bounds.items():
        matches.append(
            _SuffixRecord(
                None,
                *document,
                [bound for span in merge_spans(doc_bounds) for bound in span],
            )
        )
    return distinct, matches


def _find_group_repeats(search: Search, rows: list[tuple]) -> Iterator[_SuffixRecord]:
    records, matches = _deduplicate_suffixes(search, map(_SuffixRecord._make, rows))
    yield from matches
    if len(records) < 2:
        return
    records.sort()
    contexts = (
        (record.document, search.split(record.context), record.lead)
        for record in records
    )
    suffixes = [
        Suffix(document, symbols[:lead][::-1], symbols[lead:])
        for document, symbols, lead in contexts
    ]
    match_lengths: dict[int, tuple[int, int]] = {}
    for index, left, right in search.match(suffixes, search.window):
        max_left, max_right = match_lengths.get(index, (0, 0))
        match_lengths[index] = max(left, max_left), max(right, max_right)
    for index, (left, right) in match_lengths.items():
        _, order_id, doc_hash, positions, lead, _ = records[index]
        yield _SuffixRecord(
            None, order_id, doc_hash, _span_bounds(positions, lead - left, lead + right)
        )


def _span_bounds(positions: list[int], start: int, end: int) -> list[int]:
    return [pos + bound for pos in positions for bound in (start, end)]
