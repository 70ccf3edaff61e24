"""A text corpus from raw documents to a weighted mix, in five stages.

Every stage takes the documents that the one before kept.  Its result is
written as Parquet in the shared checkpoint folder and read again, so that a
lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed, shared_folder
from spendlake.llm.decontaminate import benchmark_passages
from spendlake.llm.jaccard import similar_document_groups
from spendlake.llm.language import UNDETERMINED, identify_language, train_language_model
from spendlake.llm.lines import drop_repeated_lines
from spendlake.llm.mixing import QUALITY_TARGETS, mix_to_targets, quality_labels

#: Mean probability of the best language under which a text counts as none of them.
LEAST_LANGUAGE_SCORE = 0.3


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(checkpointed(ids.select("doc_id").distinct())), "doc_id", "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the languages that the labelled ones have; null texts and texts without letters go."""
    model = train_language_model(docs, docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("label")))
    found = identify_language(docs, model)
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < LEAST_LANGUAGE_SCORE)))


def drop_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines found in ten or more documents stay in the first only; a document left without text goes."""
    cut = drop_repeated_lines(docs, least_documents=10, keep_first=True)
    kept = cut.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("document.n_chars")).cast("long")}
    return kept.select(*(changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group connected by 80 per cent similarity."""
    groups = similar_document_groups(docs, width=5, percent=80)
    return _without(docs, groups.where(F.col("component_id") != F.col("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return _without(docs, benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_by_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with how often to take each (``rate``, and ``copies`` in whole numbers); those taken never go.

    Columns that already have these names are replaced.
    """
    labels = quality_labels(spark.read.parquet(f"{folder}/labels.parquet"))
    rates = mix_to_targets(docs, labels, QUALITY_TARGETS).select("doc_id", "rate", "copies")
    return docs.drop("rate", "copies").join(rates.where("copies > 0"), "doc_id")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_common_lines),
    ("near-copy removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing to target weights", mix_by_quality),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of ``folder`` after all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
