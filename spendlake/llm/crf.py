"""Two-state linear-chain conditional random field, in numpy.

Sequences are columns of a (position, sequence) array of log-odds for state 1.
Forward and backward passes keep the ratio of the two states, so that a step is
a few vector operations over all sequences.
"""

from __future__ import annotations

import numpy as np


def marginals(odds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of state 1 at each position, and expected moves between states (2 x 2, summed).

    ``odds``: log-odds of state 1 from the features; ``moves``: log-weights of a move from one state to the other.
    """
    length, n = odds.shape
    weight, move = np.exp(np.clip(odds, -30, 30)), np.exp(moves)
    before = np.empty((length, n))           # forward ratio with the position's own features
    after = np.ones((length, n))             # backward ratio without them
    before[0] = weight[0]
    for t in range(1, length):
        r = before[t - 1]
        before[t] = weight[t] * (move[0, 1] + r * move[1, 1]) / (move[0, 0] + r * move[1, 0])
    for t in range(length - 2, -1, -1):
        r = weight[t + 1] * after[t + 1]
        after[t] = (move[1, 0] + r * move[1, 1]) / (move[0, 0] + r * move[0, 1])
    both = before * after
    p = both / (1 + both)
    r, s = before[:-1], (weight * after)[1:]
    total = move[0, 0] + r * move[1, 0] + s * move[0, 1] + r * s * move[1, 1]
    counts = np.array([[move[0, 0] * (1 / total).sum(), move[0, 1] * (s / total).sum()],
                       [move[1, 0] * (r / total).sum(), move[1, 1] * (r * s / total).sum()]])
    return p, counts


def train(features: np.ndarray, states: np.ndarray, n_features: int, steps: int = 120, rate: float = 0.2,
          ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Feature weights and moves that make the labelled ``states`` likely.

    ``features``: (position, sequence, k) feature numbers; number 0 stands for "none" and keeps weight 0, number 1
    is every token's own bias.
    """
    weights, moves = np.zeros(n_features), np.zeros((2, 2))
    weights[1] = -3.0
    kept = [np.zeros(n_features), np.zeros(n_features), np.zeros((2, 2)), np.zeros((2, 2))]
    seen = np.array([[((states[:-1] == a) & (states[1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for step in range(1, steps + 1):
        p, counts = marginals(weights[features].sum(axis=2), moves)
        wrong = np.repeat((p - states)[:, :, None], features.shape[2], axis=2)
        g = np.bincount(features.ravel(), weights=wrong.ravel(), minlength=n_features) / states.size + ridge * weights
        m = (counts - seen) / states.size + ridge * moves
        for at, (x, d) in enumerate(((weights, g), (moves, m))):
            kept[2 * at] += 0.1 * (d - kept[2 * at])
            kept[2 * at + 1] += 0.01 * (d * d - kept[2 * at + 1])
            x -= rate * (kept[2 * at] / (1 - 0.9 ** step)) / (np.sqrt(kept[2 * at + 1] / (1 - 0.99 ** step)) + 1e-9)
        weights[0] = 0
    return weights, moves
