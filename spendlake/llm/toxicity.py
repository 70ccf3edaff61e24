"""Toxic spans and document scores from a linear-chain conditional random field."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import crf
from spendlake.llm.common import id_bucket, in_blocks, labelled_sample, slices

#: Documents per label that the model is fitted to.  Scoring reads every text whole.
TRAINING_DOCUMENTS = 2500

#: Tokens of one sequence; a longer text is several sequences.
SEQUENCE = 128

#: Marginals below this are background and do not add to a document's score.
LEAST_MARGINAL = 0.2

TOKEN = re.compile(r"[^\W_]+")


def token_features(word: str) -> tuple[str, ...]:
    """A lower-cased word and its beginnings: inflected and compound forms share the latter."""
    return (word, word[:4] + "-", word[:5] + "-") if len(word) > 5 else (word, word[:4] + "-") if len(word) > 4 else (word,)


@dataclass
class ToxicityModel:
    """``odds``: log-odds that a token's feature adds for the toxic state."""

    odds: dict[str, float] = field(default_factory=dict, repr=False)
    bias: float = -10.0
    moves: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))

    def token_odds(self, word: str) -> float:
        get = self.odds.get
        return sum(get(f, 0.0) for f in token_features(word))


def marker_features(toxic: list[set[str]], clean: list[set[str]], ratio: float = 20.0) -> set[str]:
    """Features that explain why documents are toxic.

    Of the features that are ``ratio`` times as common in toxic documents as in clean ones, the one that occurs in
    most of the documents not yet explained is taken, until none explains a few more (two to five, by the number
    of toxic documents).  Words that only travel with a copied toxic text are passed over in that way.
    """
    least = max(2, min(5, len(toxic) // 20))
    inside, outside = Counter(f for d in toxic for f in d), Counter(f for d in clean for f in d)
    scale = max(1, len(clean)) / max(1, len(toxic))
    places = defaultdict(set)
    for at, d in enumerate(toxic):
        for f in d:
            if inside[f] >= least and inside[f] * scale >= ratio * (outside[f] + 0.5):
                places[f].add(at)
    chosen = set()
    while places:
        best = max(places, key=lambda f: (len(places[f]), -outside[f], len(f), f))
        found = places.pop(best)
        if len(found) < least:
            break
        chosen.add(best)
        places = {f: rest for f, p in places.items() if len(rest := p - found) >= least}
    return chosen


def train_toxicity_model(documents: DataFrame, labels: DataFrame, per_label: int = TRAINING_DOCUMENTS,
                         id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit the field to a bounded sample of labelled documents (``labels``: ``id``, ``label`` 0 or 1).

    Labels are given for documents; tokens of toxic documents that hold a marker feature become the labelled
    toxic tokens, all others are clean.
    """
    sample = dict(labelled_sample(documents, labels.where(F.col("label").isin(0, 1)), per_label, id_col, text_col))
    texts = [(TOKEN.findall(t.lower()), int(label)) for t, label in sorted(sample.items())]
    sets = [({f for w in set(words) for f in token_features(w)}, label) for words, label in texts]
    markers = marker_features([s for s, y in sets if y], [s for s, y in sets if not y])
    if not markers:
        return ToxicityModel()
    numbers = {f: 2 + at for at, f in enumerate(sorted(f for f, n in Counter(f for s, _ in sets for f in s).items() if n >= 5))}
    columns, states = [], []
    for words, label in texts:
        marks = [label and not markers.isdisjoint(token_features(w)) for w in words]
        centres = [at for at, m in enumerate(marks) if m][:8] or [len(words) // 2]
        for centre in centres:
            part = slice(max(0, centre - 8), max(0, centre - 8) + 16)
            rows = [[1] + [numbers.get(f, 0) for f in token_features(w)] for w in words[part]]
            columns.append([r + [0] * (4 - len(r)) for r in rows] + [[0] * 4] * (16 - len(rows)))
            states.append([int(m) for m in marks[part]] + [0] * (16 - len(rows)))
    weights, moves = crf.train(np.array(columns).transpose(1, 0, 2), np.array(states).T, len(numbers) + 2)
    return ToxicityModel({f: float(weights[n]) for f, n in numbers.items() if abs(weights[n]) > 0.05}, float(weights[1]), moves)


def _token_marginals(texts: list[list[str]], model: ToxicityModel) -> np.ndarray:
    """Toxic probability of every token of the texts, one text after the other."""
    known: dict[str, float] = {}
    odds = []
    for words in texts:
        for w in words:
            o = known.get(w)
            if o is None:
                o = known[w] = model.token_odds(w.lower())
            odds.append(o)
    sizes = np.array([len(w) for w in texts], dtype=np.int64)
    rows = -(-sizes // SEQUENCE)
    start = np.repeat((np.cumsum(rows) - rows) * SEQUENCE - (np.cumsum(sizes) - sizes), sizes)
    at = np.arange(len(odds)) + start
    grid = np.zeros(int(rows.sum()) * SEQUENCE)
    grid[at] = np.array(odds) + model.bias
    p, _ = crf.marginals(grid.reshape(-1, SEQUENCE).T, model.moves)
    return p.T.ravel()[at]


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Toxicity of every document: the id, ``score`` (0 to 1) and ``spans`` of the offending words.

    A span is ``start`` and ``end`` in code points and the word's probability.  The score is the probability that
    at least one token is toxic.  Null and empty texts score 0 without spans; repeated rows score alike.
    """
    rows = documents.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def score(batches):
        for batch in slices(batches):
            texts = batch.column(1).to_pylist()
            scores, spans = np.zeros(len(texts)), [[] for _ in texts]
            for first, block in in_blocks(texts):
                words = [TOKEN.findall(t) for t in block]
                if not any(words):
                    continue
                p = _token_marginals(words, model)
                ends = np.cumsum([len(w) for w in words])
                hits = np.flatnonzero(p >= LEAST_MARGINAL)
                owners = np.searchsorted(ends, hits, side="right")
                for at in np.unique(owners):
                    mine = hits[owners == at]
                    scores[first + at] = 1 - np.prod(1 - p[mine])
                    places = [m.span() for m in TOKEN.finditer(block[at])]
                    begin = ends[at] - len(words[at])
                    spans[first + at] = [(*places[h - begin], float(p[h])) for h in mine]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array([[dict(zip(("start", "end", "probability"), s)) for s in x] for x in spans], pa.list_(span))],
                names=[id_col, "score", "spans"])

    kind = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(score, f"`{id_col}` {kind}, score double, spans array<struct<start: int, end: int, probability: double>>")


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labelled documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = id_bucket("doc_id", 5) == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = train_toxicity_model(documents, labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label")))
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
