"""A linear-chain conditional random field in numpy, for short sequences in batches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def _padded(rows: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Stacks rows of unequal length, and tells which places are filled."""
    lengths = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), lengths.max(), *rows[0].shape[1:]), rows[0].dtype)
    for place, row in zip(out, rows):
        place[:len(row)] = row
    return out, np.arange(lengths.max()) < lengths[:, None]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Crf:
    features: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def emissions(self, tokens: Sequence[Sequence[str]]) -> np.ndarray:
        known = [[self.features[f] for f in t if f in self.features] for t in tokens]
        return np.array([self.weights[k].sum(axis=0) for k in known])

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]], batch_tokens: int = 1 << 16) -> list[np.ndarray]:
        """The likeliest states of each sequence of feature lists, by Viterbi over sequences of like length."""
        order = sorted(range(len(sequences)), key=lambda i: len(sequences[i]))
        out: list[np.ndarray] = [np.zeros(0, int)] * len(sequences)
        at = 0
        while at < len(order):
            end = at + 1
            while end < len(order) and len(sequences[order[end]]) * (end - at + 1) <= batch_tokens:
                end += 1
            part = order[at:end]
            for i, states in zip(part, self._viterbi([self.emissions(sequences[i]) for i in part])):
                out[i] = states
            at = end
        return out

    def _viterbi(self, rows: list[np.ndarray]) -> list[np.ndarray]:
        scores, filled = _padded(rows)
        best, back = scores[:, 0], []
        for t in range(1, scores.shape[1]):
            step = best[:, :, None] + self.moves
            back.append(np.where(filled[:, t, None], step.argmax(axis=1), np.arange(len(self.moves))))
            best = np.where(filled[:, t, None], step.max(axis=1) + scores[:, t], best)
        states = [best.argmax(axis=1)]
        for pointers in reversed(back):
            states.append(pointers[np.arange(len(rows)), states[-1]])
        path = np.stack(states[::-1], axis=1)
        return [p[:len(r)] for p, r in zip(path, rows)]


def train_crf(sequences: Sequence[Sequence[Sequence[str]]], states: Sequence[np.ndarray], n_states: int,
              steps: int = 150, rate: float = 0.15, ridge: float = 0.02) -> Crf:
    """Fits the field to labelled sequences by gradient steps on the exact likelihood with an L2 penalty."""
    features = {f: i for i, f in enumerate(sorted({f for s in sequences for t in s for f in t}))}
    on = np.zeros((sum(map(len, sequences)), len(features)))
    for row, token in zip(on, (t for s in sequences for t in s)):
        row[[features[f] for f in token]] = 1
    truth, filled = _padded([np.eye(n_states)[np.asarray(s)] for s in states])
    moved = np.einsum("bti,btj->ij", truth[:, :-1], truth[:, 1:])
    crf = Crf(features, np.zeros((len(features), n_states)), np.zeros((n_states, n_states)))
    memory = [np.zeros_like(crf.weights), np.zeros_like(crf.moves)]
    cuts = np.cumsum([len(s) for s in sequences])[:-1]
    for _ in range(steps):
        scores, _ = _padded(np.split(on @ crf.weights, cuts))
        ahead, behind = [scores[:, 0]], [np.zeros_like(scores[:, 0])]
        for t in range(1, scores.shape[1]):
            step = _log_sum(ahead[-1][:, :, None] + crf.moves, 1) + scores[:, t]
            ahead.append(np.where(filled[:, t, None], step, ahead[-1]))
        for t in range(scores.shape[1] - 1, 0, -1):
            step = _log_sum(crf.moves + (scores[:, t] + behind[-1])[:, None, :], 2)
            behind.append(np.where(filled[:, t, None], step, behind[-1]))
        ahead, behind = np.stack(ahead, 1), np.stack(behind[::-1], 1)
        total = _log_sum(ahead[:, -1], 1)[:, None, None]
        each = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:, :-1, :, None] + crf.moves + (scores + behind)[:, 1:, None, :] - total[..., None])
        slopes = [on.T @ (truth - each)[filled] - ridge * crf.weights,
                  moved - (pairs * filled[:, 1:, None, None]).sum(axis=(0, 1)) - ridge * crf.moves]
        for value, slope, seen in zip((crf.weights, crf.moves), slopes, memory):
            seen += slope * slope
            value += rate * slope / np.sqrt(seen + 1e-8)
    return crf
