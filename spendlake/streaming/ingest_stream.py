"""Incremental ingestion of a landing directory with Structured Streaming.

A file-source stream over the landing directory (paths and metadata only,
never file content) offers each new file once; its checkpoint remembers
what was offered across stops and restarts, and there is no file-age limit,
so a file landing late with an old modification time is still offered.
Each micro-batch runs the batch loader's body on the offered files: skip
names already in the fact table, reject invalid files, append the rest with
one load time per batch.  Because that body skips loaded names, a replayed
batch appends nothing twice.

Spark's file streams show neither names starting with ``_`` nor empty files,
so each run ends with a look at the whole listing.  The report of every batch is
kept in a table beside the checkpoint; a file that stands there is not loaded
or reported again.  If a run stops between a batch's append and its report,
the next run reports those files as skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake.operators import landing as L
from spendlake.plans.ingest import REPORT_SCHEMA, ingest_files, run_load_time
from spendlake.sources.facts import create_facts, table_exists
from spendlake.sources.landing import list_landing_dir

FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

NO_AGE_LIMIT = "36500d"


def load_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    """What became of every file offered so far under ``checkpoint``: the batch loader's report over all batches."""
    path = _report_path(checkpoint)
    return spark.read.schema(REPORT_SCHEMA).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], REPORT_SCHEMA)


def _report_path(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}-report"


def load_unreported(spark: SparkSession, landing_dir: str, table: str, checkpoint: str, load_time: Callable[[], dt.datetime],
                    offered: DataFrame | None = None) -> None:
    """Load the listed files that the report lacks: those whose ``path`` is in ``offered``, or all."""
    listing = L.landing_manifest(list_landing_dir(spark, landing_dir))
    new = listing.join(load_report(spark, checkpoint), "file_name", "left_anti")
    if offered is not None:
        new = new.join(offered.select(_without_scheme("path").alias("place")), _without_scheme("uri") == F.col("place"), "left_semi")
    entries = new.select(*listing.columns).collect()
    if entries:
        report = ingest_files(spark, spark.createDataFrame(entries, listing.schema), table, load_time())
        report.coalesce(1).write.mode("append").parquet(_report_path(checkpoint))


def _without_scheme(location: str) -> Column:
    return F.regexp_replace(location, "^[^:/]*:", "")


def ingest_stream(spark: SparkSession, landing_dir: str, table: str, checkpoint: str,
                  load_time: Callable[[], dt.datetime] = run_load_time,
                  files_per_batch: int | None = None) -> None:
    """Process every file available in ``landing_dir`` now, then stop.

    Call again later (same ``checkpoint``) to pick up files that arrived
    since; nothing is processed twice.
    """
    create_facts(spark, table)
    reader = (spark.readStream.format("binaryFile").schema(FILE_SCHEMA)
              .option("pathGlobFilter", "*.[cC][sS][vV]")
              .option("maxFileAge", NO_AGE_LIMIT))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = reader.load(landing_dir).select("path")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        load_unreported(batch.sparkSession, landing_dir, table, checkpoint, load_time, batch)

    query = (files.writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    # The stream does not see empty files and names with a leading '_'.
    load_unreported(spark, landing_dir, table, checkpoint, load_time)
