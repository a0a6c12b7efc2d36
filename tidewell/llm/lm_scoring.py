"""Score documents by their marginal probability under a unigram subword language model.

The probability of a text is summed over all its segmentations into pieces of an existing vocabulary, followed by an
end token. Pieces never cross word boundaries, so the sum factorizes over words and each distinct word's lattice is
evaluated only once. Weights are initialized from the vocabulary's scores, then fitted to the training documents by
expectation-maximization (EM), without adding or removing pieces.

The word table grows with the corpus and stays distributed. A bounded number of the most frequent words is broadcast
to every task. Other words are looked up with a join, once per block of texts however often they occur in it.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.documents import doc_id, text_bytes
from tidewell.llm.lattice import Lattice, PieceTrie, ShortLattice
from tidewell.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    chunk_by_weight,
    map_arrow_batches,
)
from tidewell.sources.storage import materialize, temporary_stages

LATTICE_BYTES = 1 << 17
COMBINE_BUFFER_BYTES = 1 << 24
TEXT_BLOCK_BYTES = 1 << 23
COMMON_WORD_BYTES = 48

_END_TOKEN = b""
_SUM_COLUMNS = ("n_known", "base_score", "score")
_WORD_COUNTS_SCHEMA = "word binary, trained long, count long"
_DOC_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known double, base_score double, score double"


def score_documents(
    docs: DataFrame,
    pieces: Mapping[bytes, float],
    held_out: Column,
    refits: int = 2,
    common_words: int = 1 << 19,
) -> DataFrame:
    """Score every row, training on those where ``held_out`` is not true. ``pieces`` comes from ``read_pieces``.

    A text's tokens are its ASCII-lowercased words plus an end token. Output columns: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability under a
    token unigram baseline with add-one smoothing) and ``score`` (log10 probability under the lattice model).

    With ``refits`` = 0 the pieces keep their initial weights. An empty text has only the end token. Rows with null or
    duplicate ids are scored and counted too. Every word has a nonzero probability, even with no training data.
    """
    spark = docs.sparkSession
    texts = docs.select(
        doc_id(), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_bytes()
    )
    trie = WorkerSingleton(spark, PieceTrie, list(pieces))
    with temporary_stages(spark) as persist:
        partial_counts = map_arrow_batches(
            texts.drop("doc_id"), _count_tokens, _WORD_COUNTS_SCHEMA, SLICE_BYTES
        )
        words = materialize(
            partial_counts.groupBy("word").agg(
                *(F.sum(name).alias(name) for name in ("trained", "count"))
            )
        )
        train_count = F.col("trained")
        totals = words.agg(
            F.sum(train_count),
            F.count_if(train_count > 0),
            F.sum(F.when(F.col("word") == _END_TOKEN, train_count)),
        )
        n_tokens, vocab_size, n_end_tokens = (total or 0 for total in totals.first())
        log_weights, end_log_prob = _fit_weights(
            words,
            trie,
            np.array(list(pieces.values())),
            n_tokens - n_end_tokens,
            n_end_tokens,
            refits,
        )

        word_scores = _score_words(words, trie, log_weights, end_log_prob)
        base_score = F.log10((F.col("trained") + 1) / float(n_tokens + vocab_size + 1))
        word_scores = materialize(
            word_scores.withColumns(
                {"n_known": F.sign("trained"), "base_score": base_score}
            )
        )
        doc_scores = _sum_document_scores(texts, word_scores, common_words).withColumn(
            "train_tokens", F.lit(n_tokens).cast("long")
        )
        n_known = F.col("n_known").cast("long")
        return persist(
            doc_scores.select(
                "doc_id",
                "held_out",
                "n_tokens",
                n_known,
                "train_tokens",
                "base_score",
                "score",
            )
        )


def _encode_tokens(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts, returning the vocabulary, the token ids and each text's token offsets."""
    # Splitting yields one empty string after a trailing space or for an empty text. This serves as the end token.
    terminated = pa.array(
        [(text.lower().rstrip() + b" ").lstrip() for text in texts], pa.binary()
    )
    token_lists = pc.ascii_split_whitespace(terminated.view(pa.string()))
    tokens = token_lists.flatten().view(pa.binary()).dictionary_encode()
    return tokens.dictionary, tokens.indices.to_numpy(), token_lists.offsets.to_numpy()


def _count_tokens(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each token's training and total counts, combining per-block counts on the map side."""

    def count_block(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        vocab, token_ids, offsets = _encode_tokens(block["text"].to_pylist())
        counts = np.bincount(token_ids)
        held_out = block["held_out"].to_numpy(zero_copy_only=False)
        held_out_counts = np.bincount(
            token_ids[np.repeat(held_out, np.diff(offsets))], minlength=len(counts)
        )
        return vocab, np.stack([counts - held_out_counts, counts])

    for chunk in chunk_by_weight(
        map(count_block, blocks),
        lambda pair: pair[0].nbytes + pair[1].nbytes,
        COMBINE_BUFFER_BYTES,
    ):
        vocabs, counts = zip(*chunk)
        words = pa.concat_arrays(vocabs).dictionary_encode()
        sums = (
            np.bincount(words.indices.to_numpy(), values).astype(np.int64)
            for values in np.hstack(counts)
        )
        yield words.dictionary, *sums


def _build_lattices(
    trie: PieceTrie, words: pa.Array, log_weights: np.ndarray
) -> Iterator[tuple]:
    """Yield (lattice, word indices) pairs that together cover all ``words``."""
    lengths = pc.binary_length(words).to_numpy()
    is_short = lengths <= ShortLattice.longest_word(log_weights)
    if is_short.any():
        yield ShortLattice(trie, words.filter(is_short)), np.flatnonzero(is_short)
    for indices in chunk_by_weight(
        np.flatnonzero(~is_short).tolist(), lambda i: int(lengths[i]) + 2, LATTICE_BYTES
    ):
        yield Lattice(trie, words.take(indices).to_pylist()), indices


def _fit_weights(
    words: DataFrame,
    trie: WorkerSingleton,
    prior: np.ndarray,
    n_words: int,
    n_end_tokens: int,
    refits: int,
) -> tuple[np.ndarray, float]:
    """Fit the piece and end-token log probabilities with EM. The prior's total pseudocount is the number of pieces."""
    train_words = words.filter(
        (F.col("trained") > 0) & (F.col("word") != _END_TOKEN)
    ).select("word", "trained")
    piece_probs, n_pieces = prior, n_words
    for _ in range(refits):
        piece_counts = _expected_piece_counts(train_words, trie, np.log(piece_probs))
        n_pieces = piece_counts.sum()
        piece_probs = (piece_counts + len(prior) * prior) / (n_pieces + len(prior))
    end_prob = (n_end_tokens + 1) / (n_pieces + n_end_tokens + 2)
    return np.log(piece_probs * (1 - end_prob)), math.log(end_prob)


def _expected_piece_counts(
    train_words: DataFrame, trie: WorkerSingleton, log_weights: np.ndarray
) -> np.ndarray:
    def run_e_step(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        counts = np.zeros(len(log_weights))
        for block in blocks:
            for lattice, indices in _build_lattices(
                trie.get(), block["word"], log_weights
            ):
                counts += lattice.expected_pieces(
                    log_weights, block["trained"].to_numpy()[indices]
                )
        yield np.flatnonzero(counts), counts[counts > 0]

    totals = (
        map_arrow_batches(
            train_words, run_e_step, "piece long, uses double", SLICE_BYTES
        )
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_weights))


def _score_words(
    words: DataFrame,
    trie: WorkerSingleton,
    log_weights: np.ndarray,
    end_log_prob: float,
) -> DataFrame:
    def score_blocks(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block in blocks:
            scores = np.empty(len(block))
            for lattice, indices in _build_lattices(
                trie.get(), block["word"], log_weights
            ):
                scores[indices] = lattice.log_probabilities(log_weights)
            scores[
                pc.equal(block["word"], _END_TOKEN).to_numpy(zero_copy_only=False)
            ] = end_log_prob
            yield *block.columns, scores / math.log(10)

    return map_arrow_batches(
        words, score_blocks, f"{_WORD_COUNTS_SCHEMA}, score double", SLICE_BYTES
    )


def _common_word_threshold(words: DataFrame, limit: int) -> int:
    """Return a count threshold reached by at most ``limit`` words, using a histogram with a few hundred bins."""
    bins = words.groupBy(F.floor(F.log2("count") * 8)).agg(
        F.max("count").alias("top"), F.count("*").alias("words")
    )
    for max_count, n_words in sorted(
        bins.select("top", "words").collect(), reverse=True
    ):
        limit -= n_words
        if limit < 0:
            return max_count + 1
    return 0


class _CommonWordScorer:
    def __init__(self, word_bytes: bytes, lengths: np.ndarray, values: np.ndarray):
        buffers = map(
            pa.py_buffer, (np.append(0, lengths.cumsum()).astype(np.int32), word_bytes)
        )
        self._words = pa.Array.from_buffers(pa.binary(), len(lengths), [None, *buffers])
        self._values = np.vstack([values, np.zeros(len(_SUM_COLUMNS))])

    def sum_up(self, texts: list[bytes]) -> list:
        """Return columns with each text's token count, partial sums over common words, and rare-word lookup data.

        Rare words get ids in order of first occurrence. A text's lookup data is the ids of all its rare tokens, the
        rare words that first occur in it, and the id of the first such word.
        """
        vocab, token_ids, offsets = _encode_tokens(texts)
        common_ids = pc.index_in(vocab, self._words).fill_null(-1).to_numpy()
        sums = [
            np.add.reduceat(column.take(token_ids), offsets[:-1])
            for column in self._values[common_ids].T
        ]
        is_rare = common_ids < 0
        rare_positions = np.flatnonzero(is_rare[token_ids])
        rare_ids = (is_rare.cumsum(dtype=np.int32) - 1)[token_ids[rare_positions]]
        rare_offsets = rare_positions.searchsorted(offsets)
        new_offsets = np.append(0, np.maximum.accumulate(rare_ids) + 1)[rare_offsets]
        rare_id_lists = pa.ListArray.from_arrays(rare_offsets, rare_ids)
        new_words = pa.ListArray.from_arrays(new_offsets, vocab.filter(is_rare))
        return [np.diff(offsets), *sums, rare_id_lists, new_words, new_offsets[:-1]]


def _add_rare_word_scores(rows: pa.Table, words: pa.Table) -> pa.Table:
    """Add rare-word scores to the partial sums of one block's rows."""
    rare_id_lists = rows["rare"].combine_chunks()
    order = np.argsort(words["number"].to_numpy())
    row_indices = rare_id_lists.value_parent_indices().to_numpy()
    word_indices = order[rare_id_lists.flatten().to_numpy()]
    result = rows.select(["doc_id", "held_out", "n_tokens"])
    for name in _SUM_COLUMNS:
        rare_sums = np.bincount(
            row_indices, words[name].to_numpy()[word_indices], len(rows)
        )
        result = result.append_column(name, pa.array(rows[name].to_numpy() + rare_sums))
    return result


def _sum_document_scores(
    texts: DataFrame, word_scores: DataFrame, common_words: int
) -> DataFrame:
    is_common = (
        F.col("count") >= _common_word_threshold(word_scores, common_words)
    ) & (F.length("word") <= COMMON_WORD_BYTES)
    words, *values = (
        column.to_numpy()
        for column in word_scores.filter(is_common)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .columns
    )
    lengths = np.fromiter(map(len, words), np.int32, len(words))
    scorer = WorkerSingleton(
        texts.sparkSession,
        _CommonWordScorer,
        b"".join(words),
        lengths,
        np.column_stack(values),
    )

    def sum_common_scores(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            columns = scorer.get().sum_up(block["text"].to_pylist())
            yield block["doc_id"], block["held_out"], *columns, np.full(
                len(block), block_id
            )

    schema = f"{_DOC_SCORES_SCHEMA}, rare array<int>, new array<binary>, first_new int, block long"
    partial_scores = materialize(
        map_arrow_batches(texts, sum_common_scores, schema, TEXT_BLOCK_BYTES)
    )
    lookups = partial_scores.select(
        F.col("block").alias("asker"),
        "first_new",
        F.posexplode("new").alias("place", "word"),
    )
    lookups = lookups.select(
        "asker", (F.col("first_new") + F.col("place")).alias("number"), "word"
    )
    # Avoid a broadcast join: both sides grow with the corpus, and their file sizes underestimate their actual size.
    rare_scores = lookups.join(
        word_scores.filter(~is_common).hint("merge"), "word"
    ).select("asker", "number", *_SUM_COLUMNS)
    return (
        partial_scores.drop("new", "first_new")
        .groupBy("block")
        .cogroup(rare_scores.groupBy("asker"))
        .applyInArrow(_add_rare_word_scores, _DOC_SCORES_SCHEMA)
    )
