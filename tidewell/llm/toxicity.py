"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

A few words can make a long text toxic, while neighbours over the full vocabulary would only share its topic. Feature
selection therefore keeps only the terms associated with toxic labels (Yang and Pedersen, 1997). Terms are words and
word prefixes, so rare forms of a word are counted together. Cosine similarity cannot distinguish a single match from
many, so the votes are calibrated together with the vector's *density*: its squared norm divided by the word count.

The examples are stored in a block-max inverted index available to every task, so the corpus is never shuffled.
"""

import math
import string
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import compress
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tidewell.llm.block_max import BlockMaxIndex
from tidewell.llm.bottom_k import shingle_hashes
from tidewell.llm.crf import minimize
from tidewell.llm.documents import doc_id, sample_labelled_documents, text_bytes
from tidewell.llm.tasks import WorkerSingleton, chunk_by_weight, map_rows, map_texts
from tidewell.sources.storage import materialize, temporary_stages

THRESHOLD = 0.5
# A term must be at least this many times more frequent in toxic examples than in clean ones.
MIN_LIFT = 3
STEM_LENGTHS = (4, 5, 6)
TERM_COUNT_BATCH_BYTES = 6 << 20

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_TERM_COUNTS_SCHEMA = "terms array<int>, counts array<int>, n_words long, digest long"
_CALIBRATION_FEATURES = ("votes.toxic_votes", "votes.clean_votes", "votes.density")
_VOTES_SCHEMA = """toxic_votes double, clean_votes double, density double, terms array<string>,
    neighbours array<struct<doc_id:long,similarity:double,toxic:boolean>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """A k-NN scorer (``jury``) and the logistic coefficients (``curve``) that map its votes to a probability."""

    jury: WorkerSingleton
    curve: tuple[float, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` from 0 to 1, matched ``terms`` and nearest ``neighbours``.

        The score depends only on the full text, so ids may be null or duplicated. A text with no vocabulary terms,
        such as an empty one, has no neighbours and is scored at the toxic rate of the examples with no terms.
        Ties between equidistant examples are broken in an order that depends only on their texts.
        """
        votes_df = docs.select(doc_id(), _knn_votes(self.jury))
        return votes_df.select(
            "doc_id",
            self._probability().alias("score"),
            "votes.terms",
            "votes.neighbours",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below ``threshold``, unchanged."""
        votes_df = docs.select(F.struct("*").alias("document"), _knn_votes(self.jury))
        return votes_df.filter(self._probability() < threshold).select("document.*")

    def _probability(self) -> Column:
        bias, *coefs = self.curve
        return 1 / (
            1
            + F.exp(
                -bias
                - sum(
                    coef * F.log1p(name)
                    for coef, name in zip(coefs, _CALIBRATION_FEATURES)
                )
            )
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    n_neighbours: int = 15,
    max_examples: int = 40_000,
    max_terms: int = 2048,
) -> ToxicityModel:
    """Fit a model on the documents that have a ``toxic`` label, downsampled to ``max_examples``.

    ``max_examples`` and ``max_terms`` bound the model size. Document frequencies are computed over all of ``docs``.
    Near-duplicate examples are removed so that rare words in a heavily duplicated text are not selected as toxic.
    Calibration is fitted on leave-one-out votes (Platt, 1999). With no labels, every text scores 0.25.
    """
    spark = docs.sparkSession
    with temporary_stages(spark):
        examples = materialize(
            _drop_near_duplicates(
                sample_labelled_documents(docs, labels, "toxic", max_examples)
            )
        )
        vocabulary = _Vocabulary(_select_toxic_terms(examples, max_terms))
        term_counts = map_texts(text_bytes(), vocabulary.count_all, _TERM_COUNTS_SCHEMA)

        terms_df = docs.select(term_counts.alias("own")).select(
            F.explode(F.array_prepend("own.terms", -1)).alias("term")
        )
        doc_freq = Counter(dict(terms_df.groupBy("term").count().collect()))
        idf = np.array(
            [
                1 + math.log((1 + doc_freq[-1]) / (1 + doc_freq[term]))
                for term in range(len(vocabulary.terms))
            ]
        )

        vectors = examples.select("doc_id", "label", term_counts.alias("own")).select(
            "doc_id", "label", "own.*"
        )
        vectors = [tuple(row) for row in vectors.filter(F.size("terms") > 0).collect()]
        scorer = WorkerSingleton(
            spark, _KnnScorer, vocabulary.terms, idf, vectors, n_neighbours
        )
        leave_one_out_df = examples.select(
            _knn_votes(scorer, without_own=True), "label"
        )
        coefs = _fit_calibration(
            leave_one_out_df.select(*_CALIBRATION_FEATURES, "label").collect()
        )
    return ToxicityModel(scorer, coefs)


def _words(text: bytes) -> list[str]:
    return (
        text.translate(_PUNCTUATION_TO_SPACE).decode(errors="replace").lower().split()
    )


def _extract_terms(words: Collection[str]) -> list[str]:
    return [
        *words,
        *(
            f"{word[:length]}-"
            for length in STEM_LENGTHS
            for word in words
            if len(word) > length
        ),
    ]


def _digest(text: bytes) -> int:
    return xxh3_64_intdigest(text) >> 1


class _Vocabulary:
    def __init__(self, terms: list[str]):
        self.terms = terms
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._head = itemgetter(slice(min(STEM_LENGTHS)))
        self._heads = set(map(self._head, terms))

    def count(self, text: bytes) -> tuple[list[int], list[int], int]:
        """Return a text's term ids in ascending order, their frequencies, and its word count."""
        words = _words(text)
        candidates = list(
            compress(words, map(self._heads.__contains__, map(self._head, words)))
        )
        counts = Counter(
            self._numbers[term]
            for term in _extract_terms(candidates)
            if term in self._numbers
        )
        term_ids = sorted(counts)
        return term_ids, [counts[term_id] for term_id in term_ids], len(words)

    def count_all(self, texts: list[bytes]) -> list[tuple]:
        return [(*self.count(text), _digest(text)) for text in texts]


class _KnnScorer:
    """A k-NN index of the examples, sorted by highest-weighted term so that similar examples share index blocks."""

    def __init__(
        self,
        terms: list[str],
        idf: np.ndarray,
        examples: list[tuple],
        n_neighbours: int,
    ):
        self._vocabulary = _Vocabulary(terms)
        self._idf = idf
        self._neighbours = n_neighbours
        entries = []
        for example_id, label, *term_counts, digest in examples:
            term_ids, weights, _ = self._vector(*term_counts)
            entries.append(
                (
                    (term_ids[weights.argmax()], digest, label),
                    (example_id, label, digest),
                    term_ids,
                    weights,
                )
            )
        entries.sort(key=lambda entry: entry[0])
        _, self._examples, term_ids, weights = zip(*entries) if entries else [()] * 4
        vector_ids = np.repeat(np.arange(len(entries)), [len(ids) for ids in term_ids])
        empty = np.empty(0, np.int64)
        postings = np.concatenate([empty, *term_ids]), np.concatenate([empty, *weights])
        self._index = BlockMaxIndex(vector_ids, *postings, len(terms))

    def vote(self, text: bytes, without_own: bool) -> tuple:
        """Return a text's toxic and clean votes (weighted by squared cosine), density, matched terms and neighbours."""
        term_ids, counts, n_words = self._vocabulary.count(text)
        if not term_ids:
            return 0.0, 0.0, 0.0, [], []
        *vector, density = self._vector(term_ids, counts, n_words)
        indices, cosines = self._index.nearest(*vector, self._neighbours + without_own)
        excluded_digest = _digest(text) if without_own else None
        nearest = zip((self._examples[index] for index in indices), cosines.tolist())
        neighbours = [
            (example_id, cosine, toxic)
            for (example_id, toxic, digest), cosine in nearest
            if digest != excluded_digest
        ]
        del neighbours[self._neighbours :]
        votes = (
            sum(cosine**2 for _, cosine, toxic in neighbours if toxic == label)
            for label in (True, False)
        )
        return (
            *votes,
            density,
            [self._vocabulary.terms[term_id] for term_id in term_ids],
            neighbours,
        )

    def _vector(
        self, term_ids: list[int], counts: list[int], n_words: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Return the term ids, L2-normalized TF-IDF weights and density."""
        weights = (1 + np.log(counts)) * self._idf[term_ids]
        return (
            np.array(term_ids),
            weights / np.linalg.norm(weights),
            weights @ weights / n_words,
        )


def _knn_votes(scorer: WorkerSingleton, without_own: bool = False) -> Column:
    def compute_votes(texts: list[bytes]) -> list[tuple]:
        return [scorer.get().vote(text, without_own) for text in texts]

    return map_texts(text_bytes(), compute_votes, _VOTES_SCHEMA).alias("votes")


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Keep one example per label and minimum shingle hash (MinHash), which near-duplicates usually share."""

    def compute_min_hashes(texts: list[bytes]) -> list[tuple]:
        return [(shingle_hashes(text.lower().split(), 5)[:1].sum(),) for text in texts]

    hashed_df = examples.withColumn(
        "family", map_texts(F.col("text"), compute_min_hashes, "hash long")
    )
    deduplicated_df = hashed_df.groupBy("family.hash", "label").agg(
        F.min(F.struct("text", "doc_id")).alias("example")
    )
    return deduplicated_df.select("label", "example.*")


def _select_toxic_terms(examples: DataFrame, max_terms: int) -> list[str]:
    """Select terms associated with toxicity, by a likelihood-ratio test strict enough to make false positives rare."""
    n_toxic, n_clean = examples.agg(
        F.count_if("label"), F.count_if(~F.col("label"))
    ).first()
    if not n_toxic or not n_clean:
        return []
    terms_df = map_rows(
        examples.select("label", "text"),
        _count_document_frequencies,
        "term string, toxic long, clean long",
    )
    terms_df = materialize(
        terms_df.groupBy("term").agg(
            F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
        )
    )

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (toxic + clean))).otherwise(0)
            for count in (toxic, clean)
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    gain = split_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    n_tests = terms_df.filter(toxic + clean > 1).count()
    significant_df = terms_df.filter(
        (gain > math.log1p(n_tests) - 1)
        & (toxic / n_toxic >= MIN_LIFT * clean / n_clean)
    )
    return [
        row["term"]
        for row in significant_df.orderBy(gain.desc(), "term")
        .limit(max_terms)
        .collect()
    ]


def _count_document_frequencies(examples: Iterator[tuple]) -> Iterator[tuple]:
    """Yield each term with its toxic and clean document frequencies, per batch of examples."""
    for batch in chunk_by_weight(
        examples, lambda example: len(example[1]), TERM_COUNT_BATCH_BYTES
    ):
        toxic_counts, clean_counts = Counter(), Counter()
        for label, text in batch:
            (toxic_counts if label else clean_counts).update(
                set(_extract_terms(set(_words(text))))
            )
        yield from (
            (term, toxic_counts[term], clean_counts[term])
            for term in toxic_counts.keys() | clean_counts.keys()
        )


def _fit_calibration(examples: list[tuple]) -> tuple[float, ...]:
    """Fit a logistic regression on log1p features. A pseudo-example with no terms and target 0.25 acts as a prior."""
    data = np.array([(0, 0, 0, 0.25), *sorted(examples)])
    features = np.column_stack([np.ones(len(data)), np.log1p(data[:, :-1])])
    targets = data[:, -1]
    l2_penalty = np.array([0, 0.1, 0.1, 0.1])

    def loss_and_gradient(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ coefs
        softplus = np.logaddexp(0, logits)
        loss = softplus.sum() - targets @ logits + l2_penalty @ coefs**2 / 2
        return (
            loss,
            (np.exp(logits - softplus) - targets) @ features + l2_penalty * coefs,
        )

    return tuple(minimize(loss_and_gradient, np.zeros(len(l2_penalty))).tolist())
