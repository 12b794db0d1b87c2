"""Linear-chain conditional random field over words, with hashed features and many chains at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Words of a chain; a text is a sequence of chains.
CHAIN_WORDS = 32
#: Numbers that fitting holds at once for the features of a block of chains, one for each feature and label.
BLOCK_NUMBERS = 1 << 24


@dataclass(frozen=True)
class Field:
    """Weights of features (one row per hash slot) and of transitions from label to label."""

    weights: np.ndarray
    transitions: np.ndarray


def marginals(emissions: np.ndarray, used: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chances of each label per word, by forward-backward, and the expected number of each transition.

    ``emissions`` is chains x words x labels; ``used`` marks the words, which come first in a chain.
    """
    local = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    step = np.exp(transitions - transitions.max())
    forward, backward = np.ones_like(local), np.ones_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, local.shape[1]):
        here = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] = here / here.sum(axis=1, keepdims=True)
    for t in range(local.shape[1] - 2, -1, -1):
        there = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(used[:, t + 1, None], there / there.sum(axis=1, keepdims=True), 1.0)
    chance = forward * backward
    chance /= chance.sum(axis=2, keepdims=True)
    pairs = np.zeros_like(step)
    for t in range(1, local.shape[1]):
        both = forward[:, t - 1, :, None] * step * (local[:, t] * backward[:, t])[:, None, :]
        pairs += (both / both.sum(axis=(1, 2), keepdims=True))[used[:, t]].sum(axis=0)
    return chance, pairs


def emissions(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Summed weights of each word's features; the last axis of ``features`` holds a word's hash slots, and -1 for none."""
    present = features >= 0
    return _summed(weights, features[present], present.sum(axis=-1))


def _summed(weights: np.ndarray, slots: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The same from the slots of all words in a row and how many each word has."""
    out = np.zeros((*counts.shape, weights.shape[1]))
    some = counts > 0
    if some.any():
        out[some] = np.add.reduceat(weights[slots], np.cumsum(counts[some]) - counts[some], axis=0)
    return out


def fit(features: np.ndarray, labels: np.ndarray, classes: int, slots: int, steps: int = 40, rate: float = 0.5, decay: float = 1e-4) -> Field:
    """Fits the field to chains: features is chains x words x hash slots of a word, labels is chains x words.

    Words can have fewer slots than there is room for, and chains fewer words; -1 fills the rest.
    Slopes are summed over blocks of chains, so memory beyond the weights does not grow with the labels.
    """
    weights, transitions = np.zeros((slots, classes)), np.zeros((classes, classes))
    seen = np.zeros_like(weights), np.zeros_like(transitions)
    present = features >= 0
    flat, counts = features[present], present.sum(axis=2)
    used = counts > 0
    ends = np.concatenate(([0], np.cumsum(counts.sum(axis=1))))
    size = max(1, int(BLOCK_NUMBERS * len(labels) // max(1, len(flat) * classes)))
    blocks = [slice(k, min(k + size, len(labels))) for k in range(0, len(labels), size)]
    moves = np.zeros_like(transitions)
    np.add.at(moves, (labels[:, :-1][used[:, 1:]], labels[:, 1:][used[:, 1:]]), 1)
    for _ in range(steps):
        slopes = np.zeros_like(weights), moves.copy()
        for block in blocks:
            own = flat[ends[block.start] : ends[block.stop]]
            error, pairs = marginals(_summed(weights, own, counts[block]), used[block], transitions)
            error = -error.reshape(-1, classes)
            error[np.arange(len(error)), labels[block].ravel()] += 1
            for k in range(classes):
                slopes[0][:, k] += np.bincount(own, np.repeat(error[:, k], counts[block].ravel()), slots)
            slopes[1][:] -= pairs
        for value, slope, total in zip((weights, transitions), slopes, seen, strict=True):
            slope -= decay * len(labels) * value
            total += slope**2
            value += rate * slope / np.sqrt(total + 1e-8)
    return Field(weights, transitions)
