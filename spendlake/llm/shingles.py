"""Hashes of words and word shingles for many texts at once, in numpy.

A word's hash is a polynomial over its bytes modulo 2^64, taken from running
sums, so that a block of texts is hashed by a few passes over its bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
_white = np.zeros(256, dtype=bool)
_white[[9, 10, 11, 12, 13, 32]] = True
_letters = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (a run without ASCII white space, A-Z in lower case), and each text's first word's number.

    The second array has one more entry: the count of all words.
    """
    data = np.frombuffer(b"\n".join(texts).lower() + b"\n", dtype=np.uint8)
    white = _white[data]
    change = np.diff(white.astype(np.int8), prepend=1)
    starts = np.flatnonzero(change == -1)
    ends = np.flatnonzero(change[1:] == 1) + 1 if len(data) > 1 else np.zeros(0, np.int64)
    sums = _letters[data]
    sums *= _power(BASE, len(data))
    np.cumsum(sums, out=sums)
    below = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - below) * _power(pow(BASE, -1, 1 << 64), len(data))[starts])
    bounds = np.cumsum([0] + [len(t) + 1 for t in texts])
    return hashes, np.searchsorted(starts, bounds)


def run_hashes(hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hash of each run of ``sizes`` words from ``starts`` on, the same wherever the run stands."""
    base = 0xD6E8FEB86659FD93
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * _power(base, len(hashes)), dtype=np.uint64)))
    return (sums[starts + sizes] - sums[starts]) * _power(pow(base, -1, 1 << 64), len(hashes) + 1)[starts]


def shingle_sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``width`` words; of all its words, if it has fewer."""
    hashes, first = word_hashes(texts)
    n = len(hashes)
    runs = np.zeros(max(0, n - width + 1), dtype=np.uint64)
    for k in range(width):
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs += hashes[k:n - width + 1 + k] if len(runs) else runs
    runs = mix(runs).view(np.int64)
    out = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= width:
            own = np.sort(runs[a:b - width + 1])
            out.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            with np.errstate(over="ignore"):
                for h in hashes[a:b]:
                    whole = whole * np.uint64(0xD6E8FEB86659FD93) + h
            out.append(mix(np.array([whole], dtype=np.uint64)).view(np.int64))
        else:
            out.append(np.zeros(0, dtype=np.int64))
    return out


def rows_with_shared_key(batches):
    """Of sorted rows (key and two more columns), those whose key another row has too, without the key.

    Rows at a batch's edges pass unseen, so a few too many are given, never too few.
    """
    for batch in batches:
        key = batch.column(0).to_numpy()
        same = np.concatenate(([True], key[1:] == key[:-1], [True]))
        yield batch.filter(pa.array(same[1:] | same[:-1])).select([1, 2])
