"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001) on batches of sequences.

A batch is a matrix with one row of feature ids per item of the concatenated sequences, plus the sequence lengths.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

# Sequences longer than this are split into chunks that are decoded as a batch.
LONG_SEQUENCE = 1 << 13


@dataclass(frozen=True)
class Crf:
    """A CRF model with emission weights per feature and label, and transition weights per label pair."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict each item's label with Viterbi decoding. Ties go to the lower label."""
        scores = _item_scores(self.weights, features)
        ends = lengths.cumsum()
        is_long = lengths > LONG_SEQUENCE
        spans = zip((ends - lengths)[is_long], ends[is_long])
        boundaries = [
            start + self._settle_joints(scores[start:end]) for start, end in spans
        ]
        packed = _PackedSequences(
            np.diff(np.sort(np.concatenate([ends, *boundaries])), prepend=0)
        )
        best_scores = np.ascontiguousarray(scores.take(packed.items, axis=0).T)
        for prev, curr in packed.steps:
            best_scores[:, curr] += (
                best_scores[:, None, prev] + self.transitions[:, :, None]
            ).max(axis=0)
        path = best_scores.argmax(axis=0)
        for prev, curr in reversed(packed.steps):
            path[prev] = (
                best_scores[:, prev] + self.transitions[:, path[curr]]
            ).argmax(axis=0)
        labels = np.empty_like(path)
        labels[packed.items] = path
        return labels

    def _settle_joints(self, scores: np.ndarray) -> np.ndarray:
        """Constrain ``scores`` in place to the best path's labels at evenly spaced indices, and return the indices.

        The chunks starting at these boundaries can then be decoded independently. Otherwise Viterbi would take one
        step per item, and its cumulative scores would grow too large to distinguish paths in single precision.
        """
        chunk_size = math.isqrt(len(scores))
        n_labels = len(self.transitions)
        boundaries = np.arange(chunk_size, len(scores), chunk_size)
        log_identity = np.where(np.eye(n_labels), 0, -np.inf)
        # Best path score through each chunk, from each label at its start to each label at the start of the next.
        chunk_scores = log_identity[:, :, None]
        for step in range(chunk_size):
            step_scores = chunk_scores + scores[step : boundaries[-1] : chunk_size].T
            chunk_scores = (step_scores[:, :, None] + self.transitions[:, :, None]).max(
                axis=1
            )

        best_scores, backpointers = np.zeros(n_labels), []
        for chunk in chunk_scores.transpose(2, 0, 1):
            backpointers.append((best_scores[:, None] + chunk).argmax(axis=0))
            best_scores = (best_scores[:, None] + chunk).max(axis=0)
        tail_scores = np.zeros(n_labels)
        for emission in scores[: boundaries[-1] : -1]:
            tail_scores = (tail_scores + emission + self.transitions).max(axis=1)

        label = (best_scores + scores[boundaries[-1]] + tail_scores).argmax()
        for boundary, prev_labels in zip(reversed(boundaries), reversed(backpointers)):
            scores[boundary] = log_identity[label]
            scores[boundary - 1] += self.transitions[:, label]
            label = prev_labels[label]
        return boundaries


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    n_features: int,
    n_labels: int,
    penalty: float,
) -> Crf:
    """Fit a CRF by maximum likelihood, with an L2 term of ``penalty`` times half the sum of squared weights."""
    packed = _PackedSequences(lengths)
    active_features, feature_idx = np.unique(
        features[packed.items], return_inverse=True
    )
    feature_idx, labels = feature_idx.reshape(features.shape), labels[packed.items]

    def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        coefs = params.reshape(-1, n_labels)
        nll, gradient = _negative_log_likelihood(
            coefs[n_labels:], coefs[:n_labels], feature_idx, labels, packed
        )
        return (
            nll + penalty / 2 * (params @ params),
            gradient.ravel() + penalty * params,
        )

    coefs = (
        minimize(compute_loss, np.zeros((n_labels + len(active_features)) * n_labels))
        .reshape(-1, n_labels)
        .astype(np.float32)
    )
    weights = np.zeros((n_features, n_labels), np.float32)
    weights[active_features] = coefs[n_labels:]
    return Crf(weights, coefs[:n_labels])


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex, non-negative ``loss_fn`` with L-BFGS. It must return the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    while np.abs(gradient).max() > 1e-6:
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while not (trial := loss_fn(params + direction))[0] <= loss + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        history.append((direction, trial[1] - gradient))
        params, improvement, (loss, gradient) = (
            params + direction,
            loss - trial[0],
            trial,
        )
        if improvement <= 1e-5 * loss:
            break
    return params


class _PackedSequences:
    """Time-major layout of a batch: the first item of every sequence, longest first, then the second, and so on.

    ``items`` holds the item indices in that order. ``steps`` holds (previous, current) slices for adjacent time steps.
    """

    def __init__(self, lengths: np.ndarray):
        starts = (lengths.cumsum() - lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.bincount(lengths).cumsum()[:-1]
        offsets = batch_sizes.cumsum() - batch_sizes
        step = np.repeat(np.arange(len(batch_sizes)), batch_sizes)
        self.items = starts[np.arange(len(step)) - offsets[step]] + step
        step_spans = zip(
            offsets.tolist(), offsets[1:].tolist(), batch_sizes[1:].tolist()
        )
        self.steps = [
            (slice(prev, prev + size), slice(curr, curr + size))
            for prev, curr, size in step_spans
        ]


def _item_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = np.zeros((len(features), weights.shape[1]), weights.dtype)
    for column in features.T:
        scores += weights.take(column, axis=0)
    return scores


def _negative_log_likelihood(
    weights: np.ndarray,
    transitions: np.ndarray,
    features: np.ndarray,
    labels: np.ndarray,
    packed: _PackedSequences,
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient (transitions first, then weights) with a scaled forward-backward pass."""
    scores = _item_scores(weights, features)
    item_idx = np.arange(len(labels))
    scores -= scores.max(axis=1, keepdims=True)
    exp_scores = np.exp(scores)
    exp_transitions = np.exp(transitions)
    scales = exp_scores.sum(axis=1, keepdims=True)
    forward = exp_scores / scales
    backward = np.ones_like(exp_scores)
    for prev, curr in packed.steps:
        unscaled = (forward[prev] @ exp_transitions) * exp_scores[curr]
        scales[curr] = unscaled.sum(axis=1, keepdims=True)
        forward[curr] = unscaled / scales[curr]
    expected = np.zeros_like(exp_transitions)
    observed = np.zeros_like(exp_transitions)
    for prev, curr in reversed(packed.steps):
        weighted_backward = exp_scores[curr] * backward[curr] / scales[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += forward[prev].T @ weighted_backward
        np.add.at(observed, (labels[prev], labels[curr]), 1)

    residuals = forward * backward
    residuals[item_idx, labels] -= 1
    weight_grads = [
        np.bincount(features.ravel(), residual.repeat(features.shape[1]), len(weights))
        for residual in residuals.T
    ]
    nll = (
        np.log(scales).sum()
        - scores[item_idx, labels].sum()
        - (observed * transitions).sum()
    )
    return nll, np.vstack(
        [expected * exp_transitions - observed, np.column_stack(weight_grads)]
    )
