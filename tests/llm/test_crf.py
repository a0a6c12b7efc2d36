from itertools import pairwise, product

import numpy as np
import pytest

from tidewell.llm import crf

LENGTHS = np.array([3, 0, 1, 5, 2, 5])


def path_scores(model, features):
    """Score every possible label path for one sequence."""
    emissions = model.weights[features].sum(axis=1)
    return {
        path: sum(emissions[position, label] for position, label in enumerate(path))
        + sum(model.transitions[pair] for pair in pairwise(path))
        for path in product(range(3), repeat=len(features))
    }


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = crf.Crf(rng.normal(size=(6, 3)), 2 * rng.normal(size=(3, 3)))
    features = rng.integers(6, size=(16, 2))
    scores = [
        path_scores(model, seq_features)
        for seq_features in np.split(features, LENGTHS.cumsum())
    ]
    assert model.decode(features, LENGTHS).tolist() == [
        label for seq_scores in scores for label in max(seq_scores, key=seq_scores.get)
    ]


@pytest.mark.parametrize("seed", range(10))
def test_chunked_decoding_matches_unchunked_decoding(seed, monkeypatch):
    rng = np.random.default_rng(seed)
    lengths = np.array([2, 0, 100, 1, 3, 4, 101, 99, 17, 0])
    model = crf.Crf(
        rng.normal(size=(600, 3)), rng.normal(size=(3, 3)) + seed * np.eye(3)
    )
    features = rng.integers(600, size=(lengths.sum(), 2))
    expected = model.decode(features, lengths).tolist()
    monkeypatch.setattr(crf, "LONG_SEQUENCE", 1)
    assert model.decode(features, lengths).tolist() == expected


def test_decoding_preserves_small_score_margins_in_long_sequences():
    model = crf.Crf(
        np.array([[100, 0], [0, 0.25]], np.float32), np.zeros((2, 2), np.float32)
    )
    features = np.zeros((300_000, 1), np.int64)
    features[[5, -5]] = 1
    assert np.flatnonzero(model.decode(features, np.array([300_000]))).tolist() == [
        5,
        299_995,
    ]


def test_fit_locally_maximizes_regularized_log_likelihood():
    rng = np.random.default_rng(0)
    features = rng.integers(6, size=(16, 2))
    labels = rng.integers(3, size=16)

    def objective(model):
        total = -((model.weights**2).sum() + (model.transitions**2).sum()) / 4
        for seq_features, path in zip(
            np.split(features, LENGTHS.cumsum()), np.split(labels, LENGTHS.cumsum())
        ):
            scores = path_scores(model, seq_features)
            total += scores[tuple(path)] - np.logaddexp.reduce(list(scores.values()))
        return total

    fitted_model = crf.fit(
        features, labels, LENGTHS, n_features=6, n_labels=3, penalty=0.5
    )
    for _ in range(20):
        perturbed_params = (
            param + rng.normal(0, 0.02, param.shape)
            for param in (fitted_model.weights, fitted_model.transitions)
        )
        assert objective(crf.Crf(*perturbed_params)) < objective(fitted_model)


def test_predicts_first_label_with_empty_training_set():
    empty = np.empty(0, np.int64)
    model = crf.fit(
        empty.reshape(0, 2), empty, empty, n_features=6, n_labels=3, penalty=1
    )
    assert model.decode(np.ones((16, 2), np.int64), LENGTHS).tolist() == [0] * 16
