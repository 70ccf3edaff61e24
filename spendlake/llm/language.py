"""Language identification with a bidirectional recurrent network over bytes."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm import gru
from spendlake.llm.common import id_bucket, in_blocks, labelled_sample, slices

#: Documents per language that the network is fitted to.
TRAINING_DOCUMENTS = 150

UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: dict[str, np.ndarray] = field(repr=False)


def train_language_model(documents: DataFrame, labels: DataFrame, per_language: int = TRAINING_DOCUMENTS,
                         id_col: str = "doc_id", text_col: str = "text") -> LanguageModel:
    """Fit the network to a bounded sample of labelled documents (``labels``: ``id``, ``label``)."""
    sample = [(t.encode(), label) for t, label in labelled_sample(documents, labels, per_language, id_col, text_col) if t]
    languages = sorted({label for _, label in sample})
    if len(languages) < 2:
        return LanguageModel(languages, {})
    weights = gru.train([t for t, _ in sample], np.array([languages.index(x) for _, x in sample]),
                        len(languages), hidden=6, steps=180)
    return LanguageModel(languages, weights)


def identify_language(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Language of every document: the id, ``lang_pred`` and ``score``.

    The score is the mean, over all bytes of the text, of the predicted language's probability.  A text that is
    null or has no letter gets ``und`` with score 0, as does every text when the model knows no language.
    Repeated rows are scored alike.  No other column is read.
    """
    rows = documents.select(id_col, F.when(F.col(text_col).rlike(r"\p{L}"), F.col(text_col)).cast("binary").alias("text"))

    def predict(batches):
        for batch in slices(batches):
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            if len(model.languages) == 1:
                names = [model.languages[0] if t else UNDETERMINED for t in texts]
                scores = np.array([1.0 if t else 0.0 for t in texts])
            elif model.languages:
                for first, block in in_blocks(texts):
                    probs = gru.text_probabilities(block, model.weights)
                    for at, (text, p) in enumerate(zip(block, probs), first):
                        if text:
                            names[at], scores[at] = model.languages[int(p.argmax())], min(1.0, p.max())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores)],
                                             names=[id_col, "lang_pred", "score"])

    kind = documents.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = id_bucket("doc_id", 4) == 2
    labels = documents.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    predicted = identify_language(documents, train_language_model(documents, labels))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
