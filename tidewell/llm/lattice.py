"""Subword segmentation lattices for a unigram language model (Kudo, 2018)."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

# Sublattices are processed in vectorized blocks of this many bytes. No piece is longer than a block.
BLOCK_BYTES = 4096
SHORT_WORD_BYTES = 32

# A float64 keeps full precision down to exp(-708).
_MIN_LOG_WEIGHT = -690
_WORD_START = "▁"


def read_pieces(model_file: str) -> dict[bytes, float]:
    """Load the pieces of a SentencePiece model that can occur within a word, with their probabilities.

    A leading space marks the start of a word. Single bytes are included as a fallback so any word can be segmented.
    Unigram scores are log probabilities; BPE scores are ranks, which are converted using Zipf's law.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    pieces = [
        model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        for piece_id in piece_ids
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    weights = (
        1 / (2 + np.argsort(np.argsort(-scores, kind="stable")))
        if (scores % 1 == 0).all()
        else np.exp(scores)
    )

    vocab = {bytes([byte]): weights.min() for byte in range(256)} | dict(
        zip(pieces, weights)
    )
    valid_pieces = {
        piece: weight for piece, weight in vocab.items() if _fits_in_word(piece)
    }
    total = sum(valid_pieces.values())
    return {piece: weight / total for piece, weight in valid_pieces.items()}


def _fits_in_word(piece: bytes) -> bool:
    return piece == b" " or piece.split() == [piece.removeprefix(b" ")]


class PieceTrie:
    """Byte trie stored as a transition table and the id of the piece ending at each node. Node 0 is the dead state."""

    def __init__(self, pieces: Sequence[bytes]):
        nodes = {b"": 1}
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes) + 1)
        self.steps = np.zeros((len(nodes) + 1, 256), np.min_scalar_type(len(nodes)))
        for prefix, node in nodes.items():
            if prefix:
                self.steps[nodes[prefix[:-1]], prefix[-1]] = node
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))


class Lattice:
    """Segmentation lattices for a batch of words, with a node per byte boundary and an edge per matching piece.

    Every segmentation passes through the nodes that no piece spans, so these cut points split a word into independent
    *sublattices*. Sublattices are short even for scripts without spaces and for encoded data.
    """

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        # No piece contains a newline, so one after each word stops trie traversal and serves as the word's last node.
        data = np.frombuffer(b"".join(b" %b\n" % word for word in words), np.uint8)
        edges, length = [], 0
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.ones(len(data), np.int32)
        while len(starts):
            nodes = trie.steps[nodes, data[starts + length]]
            length = length + 1
            starts = starts[nodes > 0]
            nodes = nodes[nodes > 0]
            piece_ids = trie.piece_at[nodes]
            edges.append(
                np.stack([starts, starts + length, piece_ids])[:, piece_ids >= 0]
            )
        starts, ends, self._pieces = np.concatenate(edges, axis=1)

        span_deltas = np.bincount(starts + 1, minlength=len(data)) - np.bincount(
            ends, minlength=len(data)
        )
        is_cut = span_deltas.cumsum() == 0
        cuts = np.flatnonzero(is_cut)
        shift = is_cut.cumsum(dtype=np.int32)[starts] - 1
        # Each cut point becomes two nodes: the last of one sublattice and the first of the next.
        sublattice_ids = np.arange(len(cuts), dtype=np.int32)
        self._starts = starts + shift
        self._ends = ends + shift
        self._firsts = cuts + sublattice_ids
        self._lasts = np.append(cuts[1:], len(data)) + sublattice_ids
        self._part_of = np.repeat(sublattice_ids, self._lasts - self._firsts + 1)
        self._word_of_part = (data[cuts] == ord(" ")).cumsum() - 1

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, summing the product of piece weights over all segmentations."""
        forward = self._sweep(self._starts, self._ends, self._firsts, log_weights)
        return np.bincount(self._word_of_part, forward[self._lasts])

    def expected_pieces(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Compute expected piece counts with the forward-backward algorithm, weighted by ``word_counts``."""
        forward = self._sweep(self._starts, self._ends, self._firsts, log_weights)
        backward = self._sweep(self._ends, self._starts, self._lasts, log_weights)
        sublattice_ids = self._part_of[self._starts]
        log_posteriors = (
            forward[self._starts]
            + log_weights[self._pieces]
            + backward[self._ends]
            - forward[self._lasts][sublattice_ids]
        )
        return np.bincount(
            self._pieces,
            np.exp(log_posteriors) * word_counts[self._word_of_part][sublattice_ids],
            len(log_weights),
        )

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        log_weights: np.ndarray,
    ):
        """Return the log of the total weight of all paths to each node from its sublattice's origin.

        A block can only be entered from the few nodes preceding it. Path weights from each of these entry nodes are
        summed for all blocks at once, then the blocks are combined sequentially.
        """
        n_nodes = len(self._part_of)
        weights = log_weights[self._pieces]
        offsets = np.arange(n_nodes) - origins[self._part_of]
        block, step = np.divmod(np.abs(offsets) - 1, BLOCK_BYTES)
        if block.max() < 1:
            return _forward_log_sum(np.zeros(n_nodes), sources, targets, weights, step)

        lookback = np.abs(targets - sources) - step[targets].astype(np.int32) - 1
        entry_offsets = np.arange(lookback.max() + 1)
        block_totals = np.zeros((n_nodes + len(entry_offsets), len(entry_offsets)))
        block_totals[n_nodes:] = np.where(np.eye(len(entry_offsets)), 0, -np.inf)
        _forward_log_sum(
            block_totals,
            np.where(lookback < 0, sources, n_nodes + lookback),
            targets,
            weights[:, None],
            step,
        )

        totals = block_totals[:n_nodes, 0].copy()
        block_order = np.argsort(block, kind="stable")
        for nodes in np.split(
            block_order, block[block_order].searchsorted(np.arange(block.max()) + 1)
        )[1:]:
            entry_nodes = nodes[:, None] - np.sign(offsets[nodes, None]) * (
                step[nodes, None] + 1 + entry_offsets
            )
            totals[nodes] = np.logaddexp.reduce(
                totals[entry_nodes] + block_totals[nodes], axis=1
            )
        return totals


class ShortLattice:
    """Variant of ``Lattice`` for words short enough to multiply weights in linear space without underflow.

    Edges are built position by position across all words. This is already topological order, so no sort is needed.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        delimited = pc.binary_join_element_wise(
            b" ", words.cast(pa.binary()), b"\n", b""
        )
        data = np.frombuffer(delimited.buffers()[2], np.uint8)
        lengths = pc.binary_length(delimited).to_numpy()
        offsets = lengths.cumsum() - lengths
        transitions = trie.steps.ravel()
        self._shape = (lengths.max(), len(words))
        self._lasts = (lengths - 1, np.arange(len(words)))
        self._edges = []
        for start in range(lengths.max() - 1):
            word_ids = np.flatnonzero(lengths > start + 1)
            end = start + 1
            nodes = (
                trie.steps[1]
                .take(data.take(offsets.take(word_ids) + start))
                .astype(np.intp)
            )
            while len(word_ids):
                self._edges.append(
                    (start, end, word_ids, trie.piece_at.take(nodes) + 1)
                )
                nodes = transitions.take(
                    nodes * 256 + data.take(offsets.take(word_ids) + end)
                )
                active = np.flatnonzero(nodes > 0)
                word_ids = word_ids.take(active)
                nodes = nodes.take(active).astype(np.intp)
                end = end + 1

    @staticmethod
    def longest_word(log_weights: np.ndarray) -> int:
        """Return the maximum supported word length in bytes for these weights."""
        return min(SHORT_WORD_BYTES, int(_MIN_LOG_WEIGHT / log_weights.min()) - 1)

    def log_probabilities(self, log_weights: np.ndarray) -> np.ndarray:
        """See ``Lattice.log_probabilities``."""
        return np.log(self._forward(self._weights(log_weights))[self._lasts])

    def expected_pieces(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """See ``Lattice.expected_pieces``."""
        weights = self._weights(log_weights)
        forward = self._forward(weights)
        backward = np.zeros(self._shape)
        edge_counts = []
        backward[self._lasts] = 1
        word_probs = forward[self._lasts]
        for start, end, word_ids, piece_ids in reversed(self._edges):
            suffix_probs = weights.take(piece_ids) * backward[end].take(word_ids)
            backward[start][word_ids] += suffix_probs
            edge_counts.append(
                forward[start].take(word_ids)
                * suffix_probs
                / word_probs.take(word_ids)
                * word_counts.take(word_ids)
            )
        piece_ids = np.concatenate([edge[-1] for edge in reversed(self._edges)])
        return np.bincount(piece_ids, np.concatenate(edge_counts), len(weights))[1:]

    @staticmethod
    def _weights(log_weights: np.ndarray) -> np.ndarray:
        """Return linear weights indexed by 1-based piece id. Id 0 marks prefix-only edges and has zero weight."""
        return np.append(0, np.exp(log_weights))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        totals = np.zeros(self._shape)
        totals[0] = 1
        for start, end, word_ids, piece_ids in self._edges:
            totals[end][word_ids] += totals[start].take(word_ids) * weights.take(
                piece_ids
            )
        return totals


def _forward_log_sum(
    totals: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    step: np.ndarray,
) -> np.ndarray:
    """Run the forward algorithm in log space, updating ``totals`` in place for all targets of a ``step`` at once."""
    order = np.argsort(step[targets] * len(step) + targets)
    sources = sources[order]
    targets = targets[order]
    weights = weights[order]
    first_edges = np.flatnonzero(np.diff(targets, prepend=-1))
    nodes = targets[first_edges]
    bounds = np.append(first_edges, len(order))
    first_nodes = np.flatnonzero(np.diff(step[nodes], prepend=-1))
    for low, high in pairwise([*first_nodes.tolist(), len(nodes)]):
        edges = slice(bounds[low], bounds[high])
        incoming = totals[sources[edges]] + weights[edges]
        totals[nodes[low:high]] = np.logaddexp.reduceat(
            incoming, bounds[low:high] - bounds[low]
        )
    return totals
