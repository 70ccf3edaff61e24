"""Running KPI views over fact rows that arrive as a stream.

Both views keep their aggregation state in Spark's state store under the
checkpoint, so a stop and restart neither loses nor double counts rows, and
no watermark is used: rows of any activity date, however late, still count.
State is bounded by the number of keys (days, or days x platforms), never by
the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlake.operators.periods import DateLike
from spendlake.plans.reports import kpi_compare
from spendlake.schema import FACT_SCHEMA
from spendlake.sources.facts import table_exists


def fact_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Fact rows appended to the Parquet folder ``source``, as a stream."""
    reader = spark.readStream.schema(FACT_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _daily_sums(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    return (rows.where(F.col("date").isNotNull())
            .groupBy("date", *keys)
            .agg(F.sum("spend").alias("spend"),
                 F.sum("conversions").alias("conversions"),
                 F.count(F.lit(1)).alias("rows")))


def run_to_end(query) -> None:
    """Wait until the stream stops, and raise what it failed with."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def daily_totals_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                        files_per_batch: int | None = None) -> None:
    """Keep daily spend, conversions and rows per platform up to date.

    Runs over everything available, then stops.  Each batch appends the
    (date, platform) totals it changed, tagged with the batch id, to the
    Parquet folder ``output``; ``current_daily_totals`` reads the latest.
    """
    sums = _daily_sums(fact_stream(spark, source, files_per_batch), ("platform",))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id))
         .write.mode("append").parquet(output))

    run_to_end(sums.writeStream.outputMode("update").foreachBatch(each_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_daily_totals(spark: SparkSession, output: str) -> DataFrame:
    """The latest totals per (date, platform) from the update log at ``output``.

    A replayed batch rewrites identical rows under the same batch id, so
    taking the row of the greatest batch id is exact.
    """
    log = spark.read.parquet(output)
    latest = log.groupBy("date", "platform").agg(
        F.max_by(F.struct("spend", "conversions", "rows"), "batch_id").alias("t"))
    return latest.select("date", "platform", F.col("t.spend").cast("double").alias("spend"),
                         F.col("t.conversions").alias("conversions"), F.col("t.rows").alias("rows"))


def compare_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                   today: DateLike = None, files_per_batch: int | None = None) -> None:
    """Keep the last-30 versus prior-30 comparison current as rows arrive.

    The stream keeps one running total per activity day; after each batch
    the comparison is recomputed from those daily totals (the anchor may
    move) and the five result rows in ``output`` are replaced.
    """
    sums = _daily_sums(fact_stream(spark, source, files_per_batch), ())

    def each_batch(daily: DataFrame, batch_id: int) -> None:
        kpi_compare(daily, today).coalesce(1).write.mode("overwrite").parquet(output)

    run_to_end(sums.writeStream.outputMode("complete").foreachBatch(each_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_compare(spark: SparkSession, output: str) -> DataFrame:
    """The five comparison rows last written by ``compare_stream``."""
    from spendlake.operators.kpi import metric_rank
    if not table_exists(spark, output):
        raise FileNotFoundError(output)
    return spark.read.parquet(output).orderBy(metric_rank(F.col("metric")))
