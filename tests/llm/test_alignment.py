"""Token alignment against overlaps of all token pairs."""

import os
import random
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from spendlake.llm.alignment import aligned_tokens, tokens_of, with_corpus_support

FOLDER = os.environ.get("TOKENIZER_DIR", "")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR names no vocabulary files")


def spans(ids, spelled):
    at = 0
    for t in ids:
        yield at, at + len(spelled[t]), t
        at += len(spelled[t])


def plain_alignment(ids_a, ids_b, a, b):
    left, right = list(spans(ids_a, a)), list(spans(ids_b, b))
    links = [(x, y) for s, e, x in left for t, f, y in right if max(s, t) < min(e, f)]
    groups, begin = [], 0
    for end in sorted({e for _, e, _ in left} & {e for _, e, _ in right}):
        groups.append("|".join(",".join(str(t) for s, e, t in side if begin <= s and e <= end) for side in (left, right)))
        begin = end
    return links, groups


def test_alignment_matches_overlaps_of_all_pairs(spark):
    rng = random.Random(2)
    letters = "abcdeXYZ 0189'.,-\n\t  \u00a0éüñ长文🙂<>|"
    texts = [None, "", " ", "\n", "x", "<|endoftext|> </s> <0x41>", "it's  two   spaces ", "unbelievable antidisestablishmentarianism 12345678", "\0", "not ▁ spelled"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 120))) for _ in range(60)] + ["the same text again"] * 3
    path_a, path_b = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
    a, b = tokens_of(path_a), tokens_of(path_b)
    library = Tokenizer.from_file(path_a)
    library.encode_special_tokens = True
    assert a.encode([t or "" for t in texts] + [" " * 20_000]) == [library.encode(" " + (t or ""), add_special_tokens=False).ids for t in texts + [" " * 20_000]]

    want, support = [], Counter()
    for text in texts:
        (ids_a,), (ids_b,) = a.encode([text or ""]), b.encode([text or ""])
        if not text or any(b"".join(side[t] for t in ids) != (" " + text).encode() for side, ids in ((a.bytes, ids_a), (b.bytes, ids_b))):
            ids_a = ids_b = []
        want.append((ids_a, ids_b, *plain_alignment(ids_a, ids_b, a.bytes, b.bytes)))
        support.update(set(want[-1][2]))
    best = defaultdict(int)
    for (x, _), n in support.items():
        best[x] = max(best[x], n)
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    got = {r["doc_id"]: r for r in with_corpus_support(aligned_tokens(documents, path_a, path_b)).collect()}
    assert len(got) == len(texts) and sum(bool(w[0]) for w in want) > 50
    for i, (ids_a, ids_b, links, groups) in enumerate(want):
        r = got[i]
        assert (r["n_a"], r["n_b"], r["n_groups"], r["groups"]) == (len(ids_a), len(ids_b), len(groups), ";".join(groups)), texts[i]
        assert r["n_links"] == len(links)
        assert r["n_best"] == sum(support[link] == best[link[0]] for link in links)
        assert r["count_sum"] == sum(support[link] for link in links)
    assert with_corpus_support(aligned_tokens(documents.limit(0), path_a, path_b)).count() == 0
