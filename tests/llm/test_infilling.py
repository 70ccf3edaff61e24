"""Fill-in-the-middle examples against plain slicing, and back to the text."""

import hashlib
import random

import pytest

from spendlake.llm.infilling import UnitIndex, fill_in_middle, original_text


def plain_example(doc_id, text):
    text = text or ""
    h = [int(hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()[k:k + 8], 16) for k in (0, 8, 16, 24)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_examples_match_plain_slicing(spark):
    rng = random.Random(8)
    texts = [None, "", "a", "é", "has <P> inside", "<", "<S", "\0\n", "长文本🙂é" * 4000]
    texts += ["".join(rng.choice("ab \n<>PSM长🙂é") for _ in range(rng.randint(1, 3000))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "no id", "x"), (3, "é", "x")]
    made = fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, output string"))
    made = made.withColumn("restored", original_text(made["output"], made["form"]))
    got = [tuple(r) for r in made.collect()]
    assert {g[2] for g in got} == {"plain", "psm", "spm"}
    assert sorted(got, key=repr) == sorted([(i, *plain_example(i, t), t or "") for i, t, _ in rows], key=repr)
    assert made.limit(0).count() == 0


@pytest.mark.parametrize("block", [1, 7, 1024])
def test_words_are_cut_with_their_white_space(block):
    for text, units in [("", []), ("  \n", ["  \n"]), ("  one two\n\nthree ", ["  one ", "two\n\n", "three "]), ("长 " * 50, ["长 "] * 50)]:
        index = UnitIndex(text.encode(), "word", block)
        assert index.units == len(units)
        for k in range(len(units) + 1):
            head = "".join(units[:k])
            assert index.cut_after(k) == (len(head.encode()), len(head))
