"""Near-duplicate detection in a block of documents with bottom-k sketches of word shingles (Cohen and Kaplan, 2007)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, chain, count

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2 ** 64 divided by the golden ratio, an odd multiplier that mixes bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Configuration for near-duplicate detection.

    Each document is a set of ``width``-word shingles, with ASCII letters lower-cased; a shorter document is a single
    shingle. Two documents match if their Jaccard similarity is at least ``threshold``. Sketches keep a set's
    ``sketch_size`` smallest hashes. Their false negative rate for pairs at the threshold is at most ``miss_chance``.
    """

    threshold: float = 0.8
    width: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-9

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        if not self.least_shared()[-1]:
            raise ValueError(
                "the sketch is too small for so low a threshold and miss chance"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold's decimal value as an exact fraction."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def least_shared(self) -> list[int]:
        """Return the minimum number of hashes a candidate pair must share, indexed by sketch size.

        Each hash in the sketch of the pair's union is in both sets with probability equal to their similarity, so
        the binomial tail gives the minimum. If the union fits in a sketch, the threshold applies directly.
        """
        size, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(size, k) * p**k * (1 - p) ** (size - k) for k in range(size)
        )
        min_shared = sum(probability <= self.miss_chance for probability in cdf)
        ratio = self.ratio
        return [
            min(min_shared, math.ceil(ratio * n_hashes)) for n_hashes in range(size + 1)
        ]


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the distinct 64-bit shingle hashes in ascending order. The first k form the bottom-k sketch."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    hashes = np.zeros(max(len(words) - width + 1, min(len(words), 1)), np.uint64)
    for offset in range(min(width, len(words))):
        hashes ^= word_hashes[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return _distinct(hashes.view(np.int64))


class NearDuplicateMatcher:
    """Clusters near duplicates among a few hundred documents."""

    def __init__(self, config: SimilarityConfig):
        self._width = config.width
        self._size = config.sketch_size
        self._ratio = config.ratio
        self._least_shared = np.array(config.least_shared())

    def groups(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the lowest index in each text's cluster. Every text must contain at least one word.

        Pairs already in the same cluster are skipped, so a group of mutual duplicates takes a single pass.
        """
        tokenized = [text.lower().split() for text in texts]
        sketches = _Sketches(
            [shingle_hashes(words, self._width)[: self._size] for words in tokenized],
            self._size,
        )
        shingle_sets = None
        cluster_ids = np.arange(len(texts))
        for doc_idx in range(len(texts) - 1):
            candidates = (
                doc_idx
                + 1
                + np.flatnonzero(cluster_ids[doc_idx + 1 :] != cluster_ids[doc_idx])
            )
            if len(candidates):
                n_shared, sample_sizes = sketches.union_sample(doc_idx, candidates)
                candidates = candidates[n_shared >= self._least_shared[sample_sizes]]
            if len(candidates):
                shingle_sets = shingle_sets or _ShingleSets(tokenized, self._width)
                n_shared, union_sizes = shingle_sets.overlaps(doc_idx, candidates)
                matches = candidates[
                    n_shared * self._ratio.denominator
                    >= union_sizes * self._ratio.numerator
                ]
                merged_ids = cluster_ids[np.append(matches, doc_idx)]
                cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
        return cluster_ids


class _Sketches:
    """A matrix with one sketch per row. Hashes are dictionary-encoded from 1, and short sketches are zero-padded."""

    def __init__(self, sketches: list[np.ndarray], size: int):
        self._lengths = np.array([len(sketch) for sketch in sketches])
        unique_hashes, codes = np.unique(np.concatenate(sketches), return_inverse=True)
        self._values = np.zeros((len(sketches), size), np.int32)
        self._values[np.arange(size) < self._lengths[:, None]] = codes + 1
        self._ranks = np.arange(1, size + 1, dtype=np.int32)
        self._count = len(unique_hashes) + 1

    def union_sample(
        self, doc_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of shared hashes in each pair's union sketch, and the size of that sketch."""
        rank_by_code = np.zeros(self._count, np.int32)
        rank_by_code[self._values[doc_idx]] = self._ranks
        rank_by_code[0] = 0
        ranks_in_doc = rank_by_code[self._values[candidates]]
        is_shared = ranks_in_doc > 0
        cumulative_shared = is_shared.cumsum(axis=1, dtype=np.int32)
        in_sample = self._ranks + ranks_in_doc - cumulative_shared <= len(self._ranks)
        union_sizes = (
            self._lengths[doc_idx]
            + self._lengths[candidates]
            - cumulative_shared[:, -1]
        )
        return (is_shared & in_sample).sum(axis=1), np.minimum(
            union_sizes, len(self._ranks)
        )


class _ShingleSets:
    """Exact shingle sets, dictionary-encoded by their words rather than by hash."""

    def __init__(self, documents: list[list[bytes]], width: int):
        padded = [words + [b""] * (width - len(words)) for words in documents]
        codes = np.fromiter(
            map({}.setdefault, chain.from_iterable(padded), count()), np.int32
        )
        windows = np.ascontiguousarray(
            np.lib.stride_tricks.sliding_window_view(codes, width)
        )
        shingles = pa.Array.from_buffers(
            pa.binary(4 * width), len(windows), [None, pa.py_buffer(windows)]
        )
        codes = shingles.dictionary_encode().indices.to_numpy()
        ends = list(accumulate(map(len, padded)))
        self._sets = [
            _distinct(codes[start : end - width + 1])
            for start, end in zip([0, *ends], ends)
        ]
        self._sizes = np.array([len(shingle_set) for shingle_set in self._sets])
        self._count = len(codes)

    def overlaps(
        self, doc_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the intersection and union sizes for each pair."""
        in_doc = np.zeros(self._count, bool)
        in_doc[self._sets[doc_idx]] = True
        sizes = self._sizes[candidates]
        is_shared = in_doc[
            np.concatenate([self._sets[candidate] for candidate in candidates])
        ]
        n_shared = np.add.reduceat(is_shared, sizes.cumsum() - sizes, dtype=np.int64)
        return n_shared, self._sizes[doc_idx] + sizes - n_shared


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
