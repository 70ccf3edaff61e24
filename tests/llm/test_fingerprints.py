"""Near copies by fingerprint against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from spendlake.llm.fingerprints import close_pairs, fingerprint_groups, simhash


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    runs = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(r, seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius=2):
    top = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= radius and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if t == old else t for t in top]
    return top


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(400)]
    texts = [None, "", " \n\t", "One", "one", "é two\tthree", "word " * 30_000]
    for _ in range(25):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(3, 400))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
    prints = [plain_fingerprint(t) for t in texts]
    assert [simhash(t) for t in texts] == prints
    top = plain_components(prints)
    assert 25 < len(set(top)) < len(texts) - 20, "the made-up texts must hold both linked and single ones"

    rows = [(100 + i, t, "x", 1) for i, t in enumerate(texts)]
    documents = spark.createDataFrame([*rows, rows[-1], (None, "all alone here", "x", 1)], "doc_id long, text string, fingerprint string, copies int")
    got = sorted((r["doc_id"] or 0, r["fingerprint"] & (1 << 64) - 1, r["component_id"]) for r in fingerprint_groups(documents).collect())
    want = [(100 + i, prints[i], 100 + top[i]) for i in range(len(texts))]
    assert got == sorted([*want, want[-1], (0, plain_fingerprint("all alone here"), None)])
    assert fingerprint_groups(documents.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [12, 22])
def test_large_groups_connect_what_a_comparison_of_all_pairs_connects(spread):
    values = np.unique(np.random.default_rng(spread).integers(0, 1 << spread, 700).astype(np.uint64) << np.uint64(30))
    a, b = close_pairs([values], 2)
    assert (np.bitwise_count(a ^ b) <= 2).all()
    place = {v: k for k, v in enumerate(values.tolist())}
    top = list(range(len(values)))
    for x, y in zip(a.tolist(), b.tolist()):
        old, new = sorted((top[place[x]], top[place[y]]), reverse=True)
        top = [new if t == old else t for t in top]
    assert top == plain_components(values.tolist())
