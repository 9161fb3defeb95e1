"""A linear-chain conditional random field in numpy: training by gradient ascent, decoding by Viterbi, both in batches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

# Cells (sequences x positions) of one padded batch.
BATCH_CELLS = 200_000


@dataclass
class ChainModel:
    """``emit[f, t]``: weight of feature f for tag t (row 0: unknown features, always 0); ``move[s, t]``: weight of tag t after s."""

    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray

    def indices(self, tokens: list[list[str]]) -> np.ndarray:
        return np.array([[self.features.get(f, 0) for f in token] for token in tokens], np.int64)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def train(sequences: list[list[list[str]]], tags: list[list[int]], n_tags: int, steps: int = 120, rate: float = 0.3, decay: float = 1e-3) -> ChainModel:
    """Fit the weights to sequences of tokens, each token a list of as many feature names, by AdaGrad steps over all of them."""
    names = {f for sequence in sequences for token in sequence for f in token}
    model = ChainModel({f: i for i, f in enumerate(sorted(names), 1)}, np.zeros((len(names) + 1, n_tags)), np.zeros((n_tags, n_tags)))
    if not sequences:
        return model
    n, longest = len(sequences), max(map(len, sequences))
    width = len(sequences[0][0])
    x, y, on = np.zeros((n, longest, width), np.int64), np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (sequence, tag) in enumerate(zip(sequences, tags, strict=True)):
        x[i, : len(sequence)], y[i, : len(tag)], on[i, : len(tag)] = model.indices(sequence), tag, True
    ends = on.sum(axis=1) - 1
    rows, pairs = np.arange(n), on[:, 1:]
    seen = np.zeros_like(model.move)
    np.add.at(seen, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
    past = [np.full_like(model.emit, 1e-6), np.full_like(model.move, 1e-6)]
    for _ in range(steps):
        scores = model.emit[x].sum(axis=2)
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, longest):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + model.move, 1) + scores[:, t]
        for t in range(longest - 2, -1, -1):
            step = _log_sum(model.move + (scores[:, t + 1] + backward[:, t + 1])[:, None, :], 2)
            backward[:, t] = np.where(on[:, t + 1, None], step, 0)
        total = _log_sum(forward[rows, ends], 1)
        expected = np.exp(forward + backward - total[:, None, None])
        missing = np.where(on[..., None], np.eye(n_tags)[y] - expected, 0)
        emit = np.zeros_like(model.emit)
        for k in range(width):
            np.add.at(emit, x[..., k], missing)
        both = forward[:, :-1, :, None] + model.move + (scores + backward)[:, 1:, None, :] - total[:, None, None, None]
        move = seen - np.exp(np.where(pairs[..., None, None], both, -np.inf)).sum(axis=(0, 1))
        for weights, gradient, squares in ((model.emit, emit, past[0]), (model.move, move, past[1])):
            gradient -= decay * weights
            squares += gradient**2
            weights += rate * gradient / np.sqrt(squares)
        model.emit[0] = 0
    return model


def _batches(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Sequences of similar length together, so that padding stays small."""
    order, start = np.argsort(lengths, kind="stable"), 0
    while start < len(order):
        stop = start + 1
        while stop < len(order) and (stop + 1 - start) * lengths[order[stop]] <= BATCH_CELLS:
            stop += 1
        yield order[start:stop]
        start = stop


def decode(model: ChainModel, sequences: list[np.ndarray]) -> list[np.ndarray]:
    """The best tags of each sequence of feature indices, by Viterbi over padded batches."""
    lengths = np.array([len(s) for s in sequences], np.int64)
    found: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sequences)
    for batch in _batches(lengths):
        longest, rows = int(lengths[batch[-1]]), np.arange(len(batch))
        scores = np.zeros((len(batch), longest, model.move.shape[0]))
        for row, i in enumerate(batch):
            scores[row, : lengths[i]] = model.emit[sequences[i]].sum(axis=1)
        back = np.zeros(scores.shape, np.int8)
        best = scores[:, 0].copy()
        last = np.where((lengths[batch] == 1)[:, None], best, -np.inf)
        for t in range(1, longest):
            through = best[:, :, None] + model.move
            back[:, t] = through.argmax(axis=1)
            best = through.max(axis=1) + scores[:, t]
            last = np.where((lengths[batch] == t + 1)[:, None], best, last)
        tags = np.zeros((len(batch), longest), np.int64)
        now = last.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            inside = t < lengths[batch]
            tags[:, t] = np.where(inside, now, 0)
            now = np.where(inside, back[rows, t, now], now)
        for row, i in enumerate(batch):
            found[i] = tags[row, : lengths[i]]
    return found
