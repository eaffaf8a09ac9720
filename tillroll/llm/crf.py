"""Linear-chain conditional random fields in numpy, over many chains at once.

A chain is the rows of a feature matrix in order. Chains are padded and sorted
by length, so each step along the chain is one array operation.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Crf(NamedTuple):
    """Weights of features by state, and of a state after another."""

    emit: np.ndarray
    step: np.ndarray


def _groups(lengths: np.ndarray, cells: int = 1 << 18):
    """Indexes of chains with similar length, at most ``cells`` padded rows together."""
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order) and lengths[order[at]]:
        size = max(1, cells // int(lengths[order[at]]))
        yield order[at : at + size]
        at += size


def _padded(scores: np.ndarray, first: np.ndarray, group: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    steps = np.arange(lengths[group[0]])
    rows = np.minimum(first[group][:, None] + steps, len(scores) - 1)
    return np.where((steps < lengths[group][:, None])[:, :, None], scores[rows], 0)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def marginals(model: Crf, features: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward: each row's state probabilities, and the expected count of each state after another.

    Chain i has the rows first[i]:first[i + 1]; empty chains are allowed.
    """
    scores, lengths = features @ model.emit, np.diff(first)
    out, pairs = np.zeros_like(scores), np.zeros_like(model.step)
    for group in _groups(lengths):
        x, size = _padded(scores, first, group, lengths), lengths[group]
        ahead, back = np.zeros_like(x), np.zeros_like(x)
        ahead[:, 0] = x[:, 0]
        for t in range(1, x.shape[1]):
            n = np.searchsorted(-size, -t, side="left")  # chains longer than t
            ahead[:n, t] = x[:n, t] + _log_sum(ahead[:n, t - 1, :, None] + model.step, 1)
        total = _log_sum(ahead[np.arange(len(group)), size - 1], 1)
        for t in range(x.shape[1] - 2, -1, -1):
            n = np.searchsorted(-size, -(t + 1), side="left")
            back[:n, t] = _log_sum(model.step + (x[:n, t + 1] + back[:n, t + 1])[:, None, :], 2)
            joint = ahead[:n, t, :, None] + model.step + (x[:n, t + 1] + back[:n, t + 1])[:, None, :]
            pairs += np.exp(joint - total[:n, None, None]).sum(axis=0)
        chance = np.exp(ahead + back - total[:, None, None])
        steps = np.arange(x.shape[1])
        inside = steps < size[:, None]
        out[(first[group][:, None] + steps)[inside]] = chance[inside]
    return out, pairs


def decode(model: Crf, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Viterbi: the most likely state of every row, taken over whole chains; ties go to the lower state."""
    scores, lengths = features @ model.emit, np.diff(first)
    out = np.zeros(len(features), dtype=np.int64)
    for group in _groups(lengths):
        x, size = _padded(scores, first, group, lengths), lengths[group]
        best, came = x[:, 0].copy(), np.zeros(x.shape, dtype=np.int64)
        for t in range(1, x.shape[1]):
            n = np.searchsorted(-size, -t, side="left")
            ways = best[:n, :, None] + model.step
            came[:n, t] = ways.argmax(axis=1)
            best[:n] = x[:n, t] + ways.max(axis=1)
        state = best.argmax(axis=1)
        for t in range(x.shape[1] - 1, -1, -1):
            n = np.searchsorted(-size, -t, side="left")
            out[first[group[:n]] + t] = state[:n]
            state[:n] = came[np.arange(n), t, state[:n]]
    return out


def fit(
    features: np.ndarray, first: np.ndarray, states: np.ndarray, n_states: int, rounds: int = 150, penalty: float = 1e-3
) -> Crf:
    """Maximum likelihood by Adam on all chains, with a squared penalty; the same input gives the same model."""
    n = max(1, len(features))
    truth = np.eye(n_states)[states]
    inner = np.ones(len(features), dtype=bool)
    inner[first[:-1][first[:-1] < len(features)]] = False
    steps = np.zeros((n_states, n_states))
    at = np.flatnonzero(inner)
    np.add.at(steps, (states[at - 1], states[at]), 1)
    weights = [np.zeros((features.shape[1], n_states)), np.zeros((n_states, n_states))]
    speed, power = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for k in range(1, rounds + 1):
        chance, pairs = marginals(Crf(*weights), features, first)
        slopes = [features.T @ (chance - truth) / n, (pairs - steps) / n]
        for i, slope in enumerate(slopes):
            slope = slope + penalty * weights[i]
            speed[i] = 0.9 * speed[i] + 0.1 * slope
            power[i] = 0.99 * power[i] + 0.01 * slope**2
            weights[i] = weights[i] - 0.1 * (speed[i] / (1 - 0.9**k)) / (np.sqrt(power[i] / (1 - 0.99**k)) + 1e-8)
    return Crf(*weights)
