"""Test windowed CRF inference against path enumeration and, on long chains, forward-backward."""

import itertools

import numpy as np
import pytest

from trendlens.llm import crf


def path_score(path, scores, start_mask, transitions):
    transition_score = sum(
        transitions[a, b]
        for a, b, is_start in zip(path, path[1:], start_mask[1:])
        if not is_start
    )
    return scores[path, range(len(path))].sum() + transition_score


@pytest.mark.parametrize("seed", range(3))
def test_inference_and_gradients_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = (
        rng.normal(size=(3, 6)),
        np.array([1, 0, 0, 0, 1, 1], bool),
        rng.normal(size=(3, 3)),
    )
    paths = np.array(list(itertools.product(range(3), repeat=6)))
    probs = np.exp([path_score(path, *model) for path in paths])
    probs /= probs.sum()
    expected = np.array([probs @ (paths == label) for label in range(3)])
    assert np.allclose(crf.compute_marginals(*model), expected)
    assert list(crf.viterbi_decode(*model)) == list(paths[probs.argmax()])

    score_grad, transition_grad = crf.gradients(*model, paths[100])
    probs[100] -= 1
    assert np.allclose(score_grad, [probs @ (paths == label) for label in range(3)])
    for a, b in itertools.product(range(3), repeat=2):
        transition_counts = ((paths[:, :3] == a) & (paths[:, 1:4] == b)).sum(axis=1)
        assert transition_grad[a, b] == pytest.approx(probs @ transition_counts)


def test_evidence_propagates_across_windows():
    scores = np.zeros((2, 1000))
    transitions = 9 * np.eye(2)
    scores[0, 0], scores[1, -1] = 2, 3
    start_mask = np.arange(1000) == 0
    forward, backward = np.ones((2, 1000, 2))
    for t in range(999):
        forward[t + 1] = forward[t] * np.exp(scores[:, t]) @ np.exp(transitions - 9)
        backward[-2 - t] = (
            backward[-1 - t] * np.exp(scores[:, -1 - t]) @ np.exp(transitions - 9)
        )
    expected = (forward * backward).T * np.exp(scores)
    assert np.allclose(
        crf.compute_marginals(scores, start_mask, transitions),
        expected / expected.sum(axis=0),
    )
    assert crf.viterbi_decode(scores, start_mask, transitions).all()
