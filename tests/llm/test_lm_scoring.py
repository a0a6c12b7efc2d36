import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_rows, shuffles_of_writes, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_rows,
    utf8,
)
from tidewell.llm import queries
from tidewell.llm.lattice import Lattice, PieceTrie, ShortLattice, read_pieces
from tidewell.llm.lm_scoring import score_documents
from tidewell.llm.tokens import get_vocabulary_path

SINGLE_BYTES = [bytes([byte]) for byte in range(256) if byte not in b"\t\n\x0b\x0c\r"]
PIECES = dict.fromkeys(SINGLE_BYTES, 0.5 / 251) | {
    b" a": 0.2,
    b"ta": 0.1,
    b"tat": 0.1,
    b" one": 0.05,
    b"ei": 0.05,
}


def segmentations(word_bytes):
    if not word_bytes:
        yield []
    for size in range(1, min(len(word_bytes), 4) + 1):
        if word_bytes[:size] in PIECES:
            yield from (
                [word_bytes[:size], *rest] for rest in segmentations(word_bytes[size:])
            )


def marginal_probability(word):
    return sum(
        math.prod(map(PIECES.get, pieces)) for pieces in segmentations(b" " + word)
    )


def reference_unigram_scores(rows, is_held_out):
    tokenized = [
        (doc_id, [*utf8(text).lower().split(), "end"]) for doc_id, text in rows
    ]
    train_counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = train_counts.total()
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((train_counts[token] + 1) / (total + len(train_counts) + 1))
            for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in train_counts for token in tokens
        ), total, score


def test_lattice_marginalizes_over_all_segmentations():
    words = [b"atatat", b"a", b"one", "teié".encode()]
    counts = np.array([2, 1, 5, 3])
    lattice = Lattice(PieceTrie(list(PIECES)), words)
    log_weights = np.log(list(PIECES.values()))
    assert lattice.log_probabilities(log_weights) == pytest.approx(
        [math.log(marginal_probability(word)) for word in words]
    )
    expected_counts = dict.fromkeys(PIECES, 0.0)
    for word, count in zip(words, counts):
        for pieces in segmentations(b" " + word):
            for piece in pieces:
                expected_counts[piece] += (
                    count
                    * math.prod(map(PIECES.get, pieces))
                    / marginal_probability(word)
                )
    assert lattice.expected_pieces(log_weights, counts) == pytest.approx(
        list(expected_counts.values())
    )


def test_long_word_does_not_underflow():
    lattice = Lattice(PieceTrie(list(PIECES)), [b"z" * 50_000])
    assert lattice.log_probabilities(np.log(list(PIECES.values()))) == pytest.approx(
        [50_001 * math.log(0.5 / 251)]
    )


def test_long_word_splits_at_boundaries_no_piece_spans():
    lattice = Lattice(PieceTrie(list(PIECES)), [b"tateiz" * 100_000])
    log_weights = np.log(list(PIECES.values()))
    segment_log_prob = math.log(marginal_probability(b"tateiz") / PIECES[b" "])
    assert lattice.log_probabilities(log_weights) == pytest.approx(
        [math.log(PIECES[b" "]) + 100_000 * segment_log_prob]
    )
    assert lattice.expected_pieces(log_weights, np.array([2])) @ list(
        map(len, PIECES)
    ) == pytest.approx(1_200_002)


@pytest.mark.parametrize("block_bytes", [5, 8, 33])
def test_lattice_results_are_independent_of_block_size(block_bytes, monkeypatch):
    pieces = [b" ", b"a", b"b", b" a", b"aa", b"ab", b"ba", b"aba", b"aaaaa"]
    lattice = Lattice(
        PieceTrie(pieces),
        [b"a" * 100, b"b", b"ab" * 40 + b"b" + b"aab" * 11, b"a" * 39, b"aaaaa"],
    )
    log_weights = np.log(np.random.default_rng(0).dirichlet(np.ones(len(pieces))))
    counts = np.arange(1, 6)
    expected = [
        *lattice.log_probabilities(log_weights),
        *lattice.expected_pieces(log_weights, counts),
    ]
    monkeypatch.setattr("tidewell.llm.lattice.BLOCK_BYTES", block_bytes)
    actual = [
        *lattice.log_probabilities(log_weights),
        *lattice.expected_pieces(log_weights, counts),
    ]
    assert actual == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("common_words", [0, 20])
def test_scores_edge_case_rows_with_and_without_common_words(spark, common_words):
    rng = random.Random(9)
    rows = [
        *enumerate(
            [
                *(" ".join(random_words(rng, 10**power, 100)) for power in range(5)),
                "a " * 1000,
                *EDGE_CASE_TEXTS,
            ]
        )
    ]
    rows += [rows[2], (None, "no id"), (51, "held out only")]
    scored_df = score_documents(
        documents(spark, rows), PIECES, F.col("doc_id") % 2 == 1, 0, common_words
    )

    expected = list(
        reference_unigram_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 1
        )
    )
    eos_prob = (sum(not row[1] for row in expected) + 1) / (expected[0][4] + 2)

    def log_probability(text):
        word_segmentations = (
            segmentations(b" " + word) for word in utf8(text).lower().split()
        )
        word_probs = (
            sum(
                math.prod(PIECES[piece] * (1 - eos_prob) for piece in pieces)
                for pieces in candidates
            )
            for candidates in word_segmentations
        )
        return sum(map(math.log10, [*word_probs, eos_prob]))

    assert_rows(
        scored_df,
        [(*row, log_probability(text)) for row, (_, text) in zip(expected, rows)],
    )


def test_fitting_on_sample_corpus_improves_held_out_score(spark, sample_dir):
    scored_df = queries.language_model_scores(spark, sample_dir)
    expected = reference_unigram_scores(
        read_sample_rows(sample_dir),
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2,
    )
    assert_rows(scored_df.drop("score"), expected)

    pieces = read_pieces(get_vocabulary_path(queries.SCORING_VOCABULARY))
    baseline_df = score_documents(
        queries.read_documents(spark, sample_dir),
        pieces,
        queries.in_fold(2, 7),
        refits=0,
    )
    baseline_score, fitted_score = (
        df.filter("held_out").agg(F.sum("score")).first()[0]
        for df in (baseline_df, scored_df)
    )
    assert 0.8 * baseline_score < fitted_score < 0


def test_handles_empty_training_set_and_empty_input(spark):
    [(*other_fields, score)] = collect_tuples(
        score_documents(documents(spark, [(1, "a")]), PIECES, F.lit(True))
    )
    assert other_fields == [1, True, 2, 0, 0, 0.0] and -10 < score < 0
    assert (
        collect_tuples(score_documents(documents(spark, []), PIECES, F.lit(False)))
        == []
    )


@pytest.mark.parametrize("scale", [1, 1e-12])
def test_short_lattice_matches_log_space_lattice(scale):
    rng = random.Random(3)
    trie = PieceTrie(list(PIECES))
    log_weights = np.log(np.array([*PIECES.values()]) * scale)
    max_length = ShortLattice.longest_word(log_weights)
    words = [
        b"",
        b"z" * max_length,
        *(
            bytes(rng.choices(b"atatonei\0\xff", k=size))
            for size in range(1, max_length + 1)
        ),
    ]
    short_lattice = ShortLattice(trie, pa.array(words))
    lattice = Lattice(trie, words)
    counts = np.arange(len(words)) * 10**9
    assert short_lattice.log_probabilities(log_weights) == pytest.approx(
        lattice.log_probabilities(log_weights), rel=1e-12
    )
    expected = lattice.expected_pieces(log_weights, counts)
    assert short_lattice.expected_pieces(log_weights, counts) == pytest.approx(
        expected, rel=1e-10
    )


def test_rare_words_are_not_shuffled_once_per_occurrence(spark, no_broadcasts):
    rows = [(doc_id, f"one tat w{doc_id} {'z' * 60} " * 500) for doc_id in range(20)]
    with shuffles_of_writes() as shuffled_row_counts:
        scored_df = score_documents(
            documents(spark, rows), PIECES, F.col("doc_id") == 3, common_words=0
        )
    assert 0 < sum(shuffled_row_counts) < 1000
    assert_rows(
        scored_df.drop("score"),
        reference_unigram_scores(rows, lambda doc_id: doc_id == 3),
    )
