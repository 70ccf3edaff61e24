"""Corpus operators against plain versions, on small made-up texts with odd rows among them."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlake.llm import decontaminate, jaccard, language, lines, mixing, neighbours, passages, privacy, toxicity, warc
from spendlake.llm.gru import text_probabilities, train

RNG = random.Random(3)
VOCABULARY = ["".join(RNG.choice("abcdefghijklmnop") for _ in range(RNG.randint(2, 8))) for _ in range(3000)]
ODD = [None, "", " \n\t", "one", "\n\n", "é", "word " * 30_000]


def prose(n, words=VOCABULARY):
    return " ".join(RNG.choice(words) for _ in range(n))


def table(spark, texts, first=0):
    """Documents with an extra column whose name an operator uses itself, and the last row repeated."""
    rows = [(first + i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1]] if rows else [], "doc_id long, text string, version string")


def test_lines_match_a_plain_version(spark):
    common = [" All rights reserved. ", "MENU", "x"]
    texts = ["\n".join(RNG.choice(common) if RNG.random() < 0.3 else prose(3) for _ in range(RNG.randint(1, 20))) for _ in range(40)] + ODD
    got = {r["document"]["doc_id"]: (r["text"], r["n_dropped"]) for r in lines.drop_repeated_lines(table(spark, texts), 5, 2, keep_first=True).collect()}
    key = lambda x: x.strip(" \t\n\r\x0b\x0c").lower()
    holders = defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    seen = set()
    for i, t in enumerate(texts):
        keep = []
        for line in (t or "").split("\n"):
            k = key(line)
            if len(k) < 2 or len(holders[k]) < 5 or k not in seen:
                keep.append(line)
            seen.add(k)
        assert got[i] == (None if t is None else "\n".join(keep), (t or "").count("\n") + 1 - len(keep)), i
    assert lines.drop_repeated_lines(table(spark, [])).count() == 0


def test_similar_groups_match_a_plain_version(spark):
    base = [prose(RNG.randint(0, 60)).split() for _ in range(20)]
    texts = []
    for _ in range(150):
        words = list(RNG.choice(base))
        for _ in range(RNG.randint(0, 2)):
            if words:
                words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
        texts.append(" ".join(words))
    texts += ODD
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for t in texts]
    top = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b) and top[i] != top[j]:
                old, new = max(top[i], top[j]), min(top[i], top[j])
                top = [new if t == old else t for t in top]
    rows = jaccard.similar_document_groups(table(spark, texts), 4, 85).collect()
    got = {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in rows}
    assert got == {(i, len(s), top[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_document_groups(table(spark, [])).count() == 0


@pytest.mark.parametrize("block", [4000, 15])
def test_all_links_of_a_document_are_counted(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_DOCUMENTS", block)
    texts = []
    for base in (prose(60).split(), prose(45).split()):
        for _ in range(40):
            words = list(base)
            for _ in range(RNG.randint(0, 2)):
                words[RNG.randrange(len(words))] = RNG.choice(VOCABULARY)
            texts.append(" ".join(words))
    texts += [prose(30), prose(30), None, "", texts[0]]
    sets = [{tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if (w := (t or "").split()) else set() for t in [*texts, texts[-1]]]
    links = [sum(i != j and bool(a) and 100 * len(a & b) >= 85 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)]
    got = sorted((r["doc_id"], r["n_links"]) for r in jaccard.similar_document_groups(table(spark, texts), 4, 85).collect())
    assert got == sorted(zip([*range(len(texts)), len(texts) - 1], links))


def test_blocks_of_a_neighbourhood_find_the_same_links():
    base = np.arange(100)
    sets = [np.sort(np.concatenate([base[:95], np.array([1000 + i])])) for i in range(12)]
    apart = np.array([0, 1] * 6)
    assert len(jaccard.similar_sets(sets, np.zeros(12), 80)) == 11 and len(jaccard.similar_sets(sets, apart, 80)) == 11


def test_repeated_passages_are_found_and_others_left(spark):
    shared = prose(70)
    texts = [f"{prose(40)} {shared} {prose(30)}", f"{prose(5)} {shared}", prose(300), prose(20), *ODD]
    got = {r["doc_id"]: (r["start_word"], r["end_word"]) for r in passages.repeated_passages(table(spark, texts)).collect()}
    assert got == {0: (40, 110), 1: (5, 75)}
    assert passages.repeated_passages(table(spark, [])).count() == 0


def repeated_plainly(texts, least=50):
    """Every maximal run of words covered by windows that another text holds."""
    split = [(t or "").lower().split() for t in texts]
    holders = defaultdict(set)
    for i, w in enumerate(split):
        for k in range(len(w) - least + 1):
            holders[tuple(w[k:k + least])].add(i)
    out = set()
    for i, w in enumerate(split):
        start = stop = None
        for k in [k for k in range(len(w) - least + 1) if len(holders[tuple(w[k:k + least])]) > 1]:
            if stop is None or k > stop:
                out |= {(i, start, stop)} if stop else set()
                start = k
            stop = k + least
        out |= {(i, start, stop)} if stop else set()
    return out


def passages_of(spark, texts):
    return {tuple(r) for r in passages.repeated_passages(table(spark, texts)).collect()}


def test_passages_that_end_in_a_common_line_are_found_whole(spark):
    footer = prose(30)
    shared = [f"{prose(RNG.randint(20, 40))} {footer}" for _ in range(30)]
    texts = [f"{prose(RNG.randint(0, 30))} {s} {prose(RNG.randint(0, 30))}" for s in shared * 2]
    texts += [f"{prose(45)} {footer} {prose(RNG.randint(0, 30))}" for _ in range(300)]
    got = passages_of(spark, texts)
    assert {i for i, _, _ in got} == set(range(60)) and got == repeated_plainly(texts)


def test_every_repeat_in_a_long_document_is_found(spark):
    shared = prose(55)
    texts = [" ".join(f"{shared} {prose(3)}" for _ in range(1500)), f"{prose(5)} {shared}", prose(80)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    try:
        got = passages_of(spark, texts)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(got) == 1501 and got == repeated_plainly(texts)


def test_benchmark_passages_are_found_and_others_left(spark):
    items = [prose(40), prose(25), "só três palavras", None, ""]
    near = items[0].split()
    near[0] = "changed"
    texts = [f"{prose(50)} {items[0].upper()}! {prose(9)}", " ".join(near), f"{prose(7)}\n{items[1]}", "x só, três palavras y", prose(200), " ".join(items[0].split()[:15]), f"«{items[1]}»", *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start_word"]) for r in decontaminate.benchmark_passages(table(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 50), (1, 0, 0), (2, 1, 7), (3, 2, 1), (6, 1, 0)}
    assert decontaminate.benchmark_passages(table(spark, []), benchmark).count() == 0


def test_benchmark_items_in_another_order_are_found(spark):
    items = [prose(56), prose(48)]
    halves = lambda text: (w := text.split()) and " ".join(w[len(w) // 2:] + w[:len(w) // 2])
    texts = [f"{prose(30)} {halves(items[0])} {prose(30)}", halves(items[1]), f"{prose(9)} {' '.join(items[0].split()[:28])} {prose(40)}"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["start_word"]) for r in decontaminate.benchmark_passages(table(spark, texts), benchmark).collect()}
    assert got == {(0, 0, 30), (1, 1, 0)}


def test_personal_data_and_disclosing_terms(spark):
    # All addresses and numbers are made up for the test.
    texts = ["a@b.c_x@y.z and 1.2.3.4.5.6.7.8 or 256.1.1.1", "card 4111 1111 1111 1111, +1 (262) 555-3752", "4" * 5000, *ODD]
    texts += [f"{prose(8)} Quillon writes from q@made-up.org {prose(8)}" for _ in range(5)] + [prose(60) for _ in range(40)]
    got = [(r["doc_id"], [(s["kind"], s["start"], s["value"]) for s in r["spans"]]) for r in privacy.find_personal_data(table(spark, texts)).collect()]
    spans = dict(got)
    assert len(got) == len(texts) + 1
    assert spans[0] == [("email", 0, "a@b.c"), ("email", 5, "_x@y.z"), ("ip", 16, "1.2.3.4"), ("ip", 24, "5.6.7.8")]
    assert spans[1] == [("card", 5, "4111 1111 1111 1111"), ("phone", 26, "+1 (262) 555-3752")]
    assert spans[2] == spans[3] == []
    named = spans[3 + len(ODD)]
    assert ("term", "Quillon") in [(k, v) for k, _, v in named] and ("email", "q@made-up.org") in [(k, v) for k, _, v in named]
    assert not any(spans[i] for i in range(len(texts) - 40, len(texts)))
    # A short name in the greeting gives away the address at the end of the letter, however far apart they are; copies prove nothing.
    other = [" ".join(VOCABULARY[k:k + 90]) for k in range(0, 540, 90)]
    letters = [f"{o[:20]} Zy {o[20:]} r@made-up.org" for o in other] + [f"{prose(5)} Vox {prose(9)} s@made-up.org"] * 6
    found = {r["doc_id"]: [s["value"] for s in r["spans"]] for r in privacy.find_personal_data(table(spark, letters + [prose(60) for _ in range(40)])).collect()}
    assert all(found[i] == ["Zy", "r@made-up.org"] for i in range(6)) and all(found[i] == ["s@made-up.org"] for i in range(6, 12))
    assert privacy.find_personal_data(table(spark, [])).count() == 0
    text = spark.createDataFrame([("to a@b.co now",)], "t string").select(privacy.sanitised_text(F.col("t"), F.expr(
        "array(named_struct('start', 3, 'end', 9, 'kind', 'email', 'value', 'a@b.co', 'removed', false))")))
    assert text.first()[0] == "to [email] now"


def test_rates_meet_the_targets(spark):
    words = {"news": VOCABULARY[:30], "code": VOCABULARY[30:60]}
    domains = ["news"] * 300 + ["code"] * 100
    texts = [prose(60, words[d]) for d in domains] + ODD[:-1]
    labels = spark.createDataFrame([(i, d) for i, d in enumerate(domains) if i % 4], "id long, label string")
    got = mixing.mix_to_targets(table(spark, texts), labels, {"news": 0.4, "code": 0.6}).collect()
    tokens = sum(r["tokens"] for r in got)
    assert len(got) == len(texts) and min(r["rate"] for r in got) >= 0
    assert sum(r["tokens"] * r["rate"] * r["shares"]["code"] for r in got) / tokens == pytest.approx(0.6, abs=0.01)
    assert np.mean([r["shares"][domains[r["doc_id"]]] for r in got if r["doc_id"] < 400]) > 0.9
    assert mixing.mix_to_targets(table(spark, []), labels.limit(0), {"news": 1.0}).count() == 0


def test_archives_round_trip(spark, tmp_path):
    trap = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    html = ["x" + trap + "tail", None, "", "WARC/1.", trap, trap, "é😀", trap * 3 + "WARC/1."]
    pages = spark.createDataFrame([(i, "http://a\r\nb", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"), least_bytes=1)
    got = {r["head"]: bytes(r["content"]).decode() for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    kinds = Counter(re.search("WARC-Type: ([a-z]+)", h)[1] for h in got)
    assert kinds == {"response": 7, "revisit": 1}
    for head, content in got.items():
        text = html[int(re.search("page:([0-9]+)", head)[1])] or ""
        assert content == ("" if "revisit" in head else text)
        assert base64.b32encode(hashlib.sha1(text.encode()).digest()).decode() in head


def test_nearest_neighbours_recall(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in sorted(neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).collect()):
        got[r["query_id"]].append(r["vec_id"])
    hits = 0
    for q in range(0, 600, 20):
        scores = (vectors @ vectors[q]).round(9)
        hits += len(set(got[q]) & set([i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]))
    assert set(got) == set(range(0, 600, 20)) and hits >= 0.9 * 300


def test_a_far_longer_vector_spoils_no_search(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(10_000, 16))
    vectors[77] *= 1000
    vectors[78] *= 1e200
    vectors[79] *= 1e-200
    df = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, length string")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 200 = 0"), 10).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append(r["vec_id"])
    best = {q: [i for i in np.argsort(-(vectors @ vectors[q])) if i != q][:10] for q in range(0, 10_000, 200)}
    assert set(got) == set(best) and sum(len(set(got[q]) & set(best[q])) for q in best) >= 0.9 * 10 * len(best)
    assert neighbours.nearest_neighbours(df.limit(0), df, 10).count() == 0


def test_the_graph_leads_to_neighbours(spark):
    """With few vectors kept in a search, a graph of chance edges finds far less."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(6000, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    codes = spark.createDataFrame([(i, "s", [int(x) for x in v * 254]) for i, v in enumerate(vectors)], "node long, shard string, code array<smallint>")
    graph, filled = np.full((6000, neighbours.DEGREE), -1), np.zeros(6000, int)
    for node, other in neighbours.neighbour_graph(codes).select("node", "other").collect():
        graph[node, filled[node]] = other
        filled[node] += 1
    queries = vectors[::60]
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :10]
    recall = lambda edges: np.mean([len(set(a) & set(b)) / 10 for a, b in zip(neighbours.greedy_search(vectors, edges, queries, 10, beam=10)[0], best)])
    assert recall(graph) > 2 * recall(rng.integers(0, 6000, graph.shape))


@pytest.fixture(scope="module")
def spoken(spark):
    """Two invented languages, and insults in a third of the texts of each; both made up for the test."""
    words = ["".join(RNG.choice(s) for _ in range(RNG.randint(2, 7))) for s in ("aeioulmn", "zkrtxöüä") for _ in range(400)]
    rows = []
    for i in range(600):
        own = words[:400] if i % 2 else words[400:]
        bad = ["grobnik" + RNG.choice(own)] * 3 if i % 3 == 0 else []
        text = prose(40, own).split() + bad
        RNG.shuffle(text)
        rows.append((i, " ".join(text), "ab"[i % 2], int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int").cache()


def test_language_of_held_out_texts(spark, spoken):
    known = spoken.where("doc_id < 400")
    model = language.train_language_model(known, known.selectExpr("doc_id as id", "lang as label"))
    right = language.identify_language(spoken.where("doc_id >= 400"), model).join(spoken, "doc_id").where("lang = lang_pred").count()
    assert right >= 190
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_language(table(spark, [*ODD, "123"]), model).collect()}
    assert all(odd[i] == ("und", 0.0) for i in (0, 1, 2, 4, 7)) and odd[3][0] in "ab"


def test_language_behind_a_long_foreign_header_is_learned(spark):
    # Both languages are made up for the test.
    one, other = (["".join(RNG.choice(s) for _ in range(5)) for _ in range(200)] for s in ("aeioulmn", "zkrtxvwq"))
    texts = [f"{prose(110, other)} {prose(220, one)}" if i % 2 else prose(200, other) for i in range(80)]
    labels = spark.createDataFrame([(i, "ba"[i % 2]) for i in range(80)], "id long, label string")
    model = language.train_language_model(table(spark, texts), labels)
    held_out = table(spark, [prose(60, one) for _ in range(20)])
    assert {r["lang_pred"] for r in language.identify_language(held_out, model).collect()} == {"a"}


def test_toxicity_of_held_out_texts(spark, spoken):
    known = spoken.where("doc_id < 400")
    model = toxicity.train_toxicity_model(known, known.selectExpr("doc_id as id", "toxic as label"))
    got = toxicity.score_toxicity(spoken.where("doc_id >= 400"), model).join(spoken, "doc_id").collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in got) >= 190
    assert all(r["text"][s["start"]:s["end"]].startswith("grobnik") for r in got for s in r["spans"] if s["probability"] > 0.9)
    assert {r["score"] for r in toxicity.score_toxicity(table(spark, [None, ""]), model).collect()} == {0.0}


def test_network_learns_from_short_texts_beside_long_ones():
    texts = [b"abcabc" * 30, b"xyzxyz" * 5]
    weights = train(texts, np.array([0, 1]), 2, steps=60, batch=8)
    assert text_probabilities(texts, weights).argmax(axis=1).tolist() == [0, 1]


def test_network_learns_two_alphabets():
    texts = [b"abcabc" * 12, b"xyzxyz" * 12]
    weights = train(texts, np.array([0, 1]), 2, steps=60, batch=8)
    assert text_probabilities(texts, weights).argmax(axis=1).tolist() == [0, 1]
