"""Bidirectional gated recurrent network over bytes, in numpy.

Text is cut into segments of at most ``SEGMENT`` bytes.  One network reads each
segment forwards and one backwards; every byte position gets a probability for
each label from the two hidden states.  Training is backpropagation through
time with Adam.
"""

from __future__ import annotations

import numpy as np

SEGMENT = 64
HIDDEN = 8


def segments(texts: list[bytes], length: int = SEGMENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of ``texts`` as rows of ``length`` bytes: (bytes, bytes used in each row, text of each row)."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    rows = -(-sizes // length)
    owner = np.repeat(np.arange(len(texts)), rows)
    data = np.frombuffer(b"".join(t.ljust(int(r) * length, b" ") for t, r in zip(texts, rows)), dtype=np.uint8)
    within = np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)
    used = np.minimum(length, sizes[owner] - within * length)
    return data.reshape(-1, length), used, owner


def _read(data: np.ndarray, p: dict[str, np.ndarray], side: str, keep: list | None = None) -> np.ndarray:
    """Hidden states (position, unit, row) of one reading direction; ``keep`` collects the gates for training.

    Units come before rows, so that each gate is one contiguous block.
    """
    table, recur = p["in_" + side], p["rec_" + side]
    n, length = data.shape
    units = recur.shape[1]
    states = np.empty((length, units, n), dtype=np.float32)
    h = np.zeros((units, n), dtype=np.float32)
    columns = np.ascontiguousarray(data.T).astype(np.intp)
    a, hu = np.empty((3 * units, n), np.float32), np.empty((3 * units, n), np.float32)
    gates, new = a[:2 * units], a[2 * units:]
    for t in range(length) if side == "f" else range(length - 1, -1, -1):
        np.take(table, columns[t], axis=1, out=a, mode="clip")
        np.matmul(recur, h, out=hu)
        gates += hu[:2 * units]
        gates *= 0.5                      # the logistic function by way of tanh
        np.tanh(gates, out=gates)
        gates += 1.0
        gates *= 0.5
        z, r, own = gates[:units], gates[units:], hu[2 * units:]
        if keep is None:
            own *= r
            new += own
        else:
            new += r * own
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((t, h, z.copy(), r.copy(), own.copy(), new.copy()))
        now = states[t]
        np.subtract(h, new, out=now)
        now *= z
        now += new
        h = now
    return states


def position_probabilities(data: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """Label probabilities of every byte: (position, label, row)."""
    scores = p["out_f"] @ _read(data, p, "f")
    scores += p["out_b"] @ _read(data, p, "b")
    scores += p["bias"][:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def text_probabilities(texts: list[bytes], p: dict[str, np.ndarray], rows_at_once: int = 1024) -> np.ndarray:
    """Mean of the position probabilities over all bytes of each text; zeros for an empty text."""
    n_labels = len(p["bias"])
    totals = np.zeros((len(texts), n_labels))
    data, used, owner = segments(texts)
    for at in range(0, len(data), rows_at_once):
        part = slice(at, at + rows_at_once)
        probs = position_probabilities(data[part], p)
        if (used[part] < SEGMENT).any():
            probs *= (np.arange(SEGMENT)[:, None] < used[part][None, :])[:, None, :]
        sums = probs.sum(axis=0)
        for k in range(n_labels):
            totals[:, k] += np.bincount(owner[part], weights=sums[k], minlength=len(texts))
    return totals / np.maximum(1, [[len(t)] for t in texts])


def _backwards(data, p, side, keep, d_states, grads) -> None:
    recur = p["rec_" + side]
    d_h = np.zeros_like(d_states[0])
    d_table = np.zeros_like(p["in_" + side])
    d_recur = np.zeros_like(recur)
    for t, h, z, r, own, new in reversed(keep):
        d = d_h + d_states[t]
        d_new = (1 - z) * d * (1 - new * new)
        d_z = (h - new) * d * z * (1 - z)
        d_r = d_new * own * r * (1 - r)
        d_rec = np.vstack((d_z, d_r, d_new * r))
        d_recur += d_rec @ h.T
        d_h = z * d + recur.T @ d_rec
        order = np.argsort(data[:, t], kind="stable")
        seen, first = np.unique(data[order, t], return_index=True)
        d_table[:, seen] += np.add.reduceat(np.vstack((d_z, d_r, d_new))[:, order], first, axis=1)
    grads["in_" + side], grads["rec_" + side] = d_table, d_recur


def train(texts: list[bytes], labels: np.ndarray, n_labels: int, steps: int = 240, batch: int = 256,
          hidden: int = HIDDEN, rate: float = 0.02, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to segments of labelled texts; every position carries its text's label, padding none."""
    rng = np.random.default_rng(seed)
    data, used, owner = segments(texts)
    target = np.asarray(labels)[owner]
    p = {"bias": np.zeros(n_labels, np.float32)}
    for side in "fb":
        p["in_" + side] = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        p["rec_" + side] = rng.normal(0, 0.3, (3 * hidden, hidden)).astype(np.float32)
        p["out_" + side] = rng.normal(0, 0.3, (n_labels, hidden)).astype(np.float32)
    first = {k: np.zeros_like(v) for k, v in p.items()}
    second = {k: np.zeros_like(v) for k, v in p.items()}
    by_label = [np.flatnonzero(target == k) for k in range(n_labels)]
    by_label = [x for x in by_label if len(x)]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(x, max(1, batch // len(by_label))) for x in by_label])
        x, y = data[pick], target[pick]
        keep = {"f": [], "b": []}
        states = {side: _read(x, p, side, keep[side]) for side in "fb"}
        scores = p["out_f"] @ states["f"] + p["out_b"] @ states["b"] + p["bias"][:, None]
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        d = scores / scores.sum(axis=1, keepdims=True)
        d[:, y, np.arange(len(y))] -= 1
        d *= (np.arange(SEGMENT)[:, None] < used[pick])[:, None, :]
        d /= used[pick].sum()
        grads = {"bias": d.sum(axis=(0, 2))}
        for side in "fb":
            grads["out_" + side] = np.einsum("tkn,tun->ku", d, states[side], optimize=True)
            _backwards(x, p, side, keep[side], p["out_" + side].T @ d, grads)
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] = (p[k] - rate * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return p
