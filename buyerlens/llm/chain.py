"""Linear-chain conditional random fields over hashed word features, many texts at a time.

The words of all texts of a block are laid out position by position: first every
text's first word, then every second word, and so on. One numpy step then advances
all texts that still have words, whatever their lengths.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Model(NamedTuple):
    weights: np.ndarray  # feature buckets x labels
    moves: np.ndarray  # labels x labels, from the previous word's label


class Layout:
    """Where each word lies when texts with the given numbers of words are laid out by position."""

    def __init__(self, counts: np.ndarray):
        order = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int64)
        rank[order] = np.arange(len(counts))
        longest = int(counts.max()) if len(counts) else 0
        self.active = len(counts) - np.searchsorted(np.sort(counts), np.arange(longest), "right")
        self.base = np.concatenate([[0], np.cumsum(self.active)])
        first = np.concatenate([[0], np.cumsum(counts)])[:-1]
        step = np.arange(counts.sum()) - np.repeat(first, counts)
        self.place = self.base[step] + np.repeat(rank, counts)

    def steps(self) -> list[tuple[int, int, int]]:
        """For every position but the first: start of the previous one, start of this one, texts with this one."""
        return list(zip(self.base[:-2].tolist(), self.base[1:-1].tolist(), self.active[1:].tolist()))


def scores(model: Model, features: np.ndarray) -> np.ndarray:
    """Score of each label for each word: the summed weights of the word's features (words x features)."""
    total = model.weights[features[:, 0]]
    for k in range(1, features.shape[1]):
        total += model.weights[features[:, k]]
    return total


def posteriors(word_scores: np.ndarray, moves: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label for each word by forward-backward, and the expected number of moves."""
    n, k = word_scores.shape
    local = np.empty((n, k), np.float32)
    local[layout.place] = np.exp(word_scores - word_scores.max(axis=1, keepdims=True))
    step = np.exp(moves - moves.max()).astype(np.float32)
    forward, backward, expected = local.copy(), np.ones((n, k), np.float32), np.zeros((k, k))
    head = forward[: layout.active[0]] if n else forward
    head /= head.sum(axis=1, keepdims=True)
    steps = layout.steps()
    for before, at, size in steps:
        now = forward[at : at + size]
        now *= forward[before : before + size] @ step
        now /= now.sum(axis=1, keepdims=True)
    for before, at, size in reversed(steps):
        ahead = local[at : at + size] * backward[at : at + size]
        back = ahead @ step.T
        past = forward[before : before + size]
        ahead /= (past * back).sum(axis=1, keepdims=True)
        expected += past.T @ ahead
        backward[before : before + size] = back / back.sum(axis=1, keepdims=True)
    forward *= backward
    forward /= forward.sum(axis=1, keepdims=True)
    return forward[layout.place], expected * step


def best_labels(word_scores: np.ndarray, moves: np.ndarray, layout: Layout) -> np.ndarray:
    """The most probable sequence of labels of each text, by Viterbi decoding."""
    n, k = word_scores.shape
    best = np.empty((n, k), np.float32)
    best[layout.place] = word_scores
    came = np.zeros((n, k), np.int8)
    steps = layout.steps()
    for before, at, size in steps:
        paths = best[before : before + size, :, None] + moves
        came[at : at + size] = paths.argmax(axis=1)
        best[at : at + size] += paths.max(axis=1)
    labels = best.argmax(axis=1).astype(np.int8)  # right for last words; the others are overwritten below
    for before, at, size in reversed(steps):
        labels[before : before + size] = came[np.arange(at, at + size), labels[at : at + size]]
    return labels[layout.place]


def train(features: np.ndarray, labels: np.ndarray, counts: np.ndarray, n_labels: int, buckets: int,
          epochs: int = 6, batch_words: int = 20_000, rate: float = 0.3, seed: int = 7) -> Model:
    """Fit a model to labelled sequences by AdaGrad steps on the log-likelihood."""
    model = Model(np.zeros((buckets, n_labels), np.float32), np.zeros((n_labels, n_labels), np.float32))
    seen = [np.full(x.shape, 1e-2, np.float32) for x in model]
    first = np.concatenate([[0], np.cumsum(counts)])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        order = rng.permutation(len(counts))
        cuts = np.flatnonzero(np.diff(np.cumsum(counts[order]) // batch_words)) + 1
        for part in np.split(order, cuts):
            rows = np.concatenate([np.arange(first[i], first[i + 1]) for i in part])
            if not len(rows):
                continue
            layout, own = Layout(counts[part]), labels[rows]
            error, expected = posteriors(scores(model, features[rows]), model.moves, layout)
            error = -error
            error[np.arange(len(rows)), own] += 1
            inner = np.ones(len(rows), bool)
            inner[np.concatenate([[0], np.cumsum(counts[part])[:-1]])[counts[part] > 0]] = False
            moved = np.zeros_like(expected)
            np.add.at(moved, (own[np.flatnonzero(inner) - 1], own[inner]), 1)
            flat = features[rows].ravel()
            gradient = np.stack([np.bincount(flat, np.repeat(error[:, k], features.shape[1]), buckets) for k in range(n_labels)], 1)
            for weights, total, slope in zip(model, seen, (gradient, moved - expected)):
                slope = slope / len(part)
                total += slope * slope
                weights += rate * slope / np.sqrt(total)
    return model
