"""Answering the question log continuously as questions are logged.

The comparison is computed once from the (static) fact table and travels
with the plan as literals.  Each micro-batch keeps one row per question id,
drops ids already present in the answer table, and appends the answers, so
neither a restart nor a replayed batch answers a question twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlake.operators.periods import DateLike, PeriodBounds, resolve_anchor
from spendlake.plans.questions import answer_with, classify_questions, collected_report
from spendlake.plans.reports import kpi_compare
from spendlake.sources.facts import table_exists

QUESTION_SCHEMA = T.StructType([
    T.StructField("question_id", T.LongType()),
    T.StructField("asked_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])


def answer_questions_stream(spark: SparkSession, source: str, facts: DataFrame, output: str,
                            checkpoint: str, today: DateLike = None,
                            files_per_batch: int | None = None) -> None:
    """Answer every question available in the Parquet folder ``source``, then stop."""
    anchor = resolve_anchor(facts, today)
    report = collected_report(kpi_compare(facts, bounds=PeriodBounds.ending_at(anchor)))
    reader = spark.readStream.schema(QUESTION_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    questions = reader.parquet(source)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["question_id"])
        if table_exists(spark, output):
            answered = spark.read.parquet(output).select("question_id")
            fresh = fresh.join(answered, "question_id", "left_anti")
        answer_with(classify_questions(fresh), report, anchor).write.mode("append").parquet(output)

    query = (questions.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
