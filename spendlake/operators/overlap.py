"""Loaded files that share part of their rows, as repeated exports of a growing source do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.common import stored
from spendlake.operators.profile import row_hashes
from spendlake.schema import REQUIRED_COLUMNS


def overlapping_loaded_files(facts: DataFrame, percent: int = 10) -> DataFrame:
    """Pairs of files that have at least ``percent`` of the smaller one's rows in common, counted as often as both hold them.

    Gives ``file_name``, ``earlier_file_name`` (loaded first; of equals the smaller name), ``shared_rows`` and ``share``.
    Rows are equal if their ten data columns are; NULL equals NULL.

    Files that overlap so much must share one of the smaller file's rarer rows: those left after setting aside fewer than
    ``percent`` of its rows, the ones found in most files.  Only rarer rows propose pairs, so that a row found in every
    file pairs none by itself; what was set aside is then counted for the proposed pairs alone.
    """
    h1, h2 = row_hashes(facts, REQUIRED_COLUMNS)
    # One shuffle, by row, serves the counts per file and across files; written once, as every step below needs them.
    held = (facts.select(F.struct(h1.alias("h1"), h2.alias("h2")).alias("row"), F.col("source_file_name").alias("file"), "load_date")
            .repartition("row").groupBy("row", "file").agg(F.count("*").alias("times"), F.min("load_date").alias("first_load")))
    held = stored(held.withColumn("files", F.count("*").over(Window.partitionBy("row"))))
    files = held.groupBy("file").agg(F.sum("times").alias("n"), F.min("first_load").alias("first_load"))

    # Per file and number of holders, how many rows are found in more files still: a small table, whatever a file's size.
    commoner = Window.partitionBy("file").orderBy(F.desc("files")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = (held.groupBy("file", "files").agg(F.sum("times").alias("rows")).withColumn("from_here", F.sum("rows").over(commoner))
              .join(files, "file").select("file", "files", "n", (100 * F.col("from_here") >= percent * F.col("n")).alias("rare")))
    shared = held.where("files > 1").join(levels, ["file", "files"])

    smaller = shared.where("rare").select("row", F.struct("n", "file").alias("a"), F.col("times").alias("times_a"))
    larger = shared.select("row", F.struct("n", "file").alias("b"), F.col("times").alias("times_b"))
    least = F.least("times_a", "times_b")
    proposed = smaller.join(larger, "row").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum(least).alias("rows"))

    aside = shared.where(~F.col("rare")).select("row", F.struct("n", "file").alias("a"), F.col("times").alias("times_a"))
    rest = proposed.select("a", "b").join(aside, "a").join(larger, ["row", "b"]).groupBy("a", "b").agg(F.sum(least).alias("rows"))
    pairs = (proposed.unionByName(rest).groupBy("a", "b").agg(F.sum("rows").alias("shared_rows"))
             .where(100 * F.col("shared_rows") >= percent * F.col("a.n")))
    first = files.select(F.col("file").alias("file_a"), F.col("first_load").alias("load_a"))
    second = files.select(F.col("file").alias("file_b"), F.col("first_load").alias("load_b"))
    a_first = F.struct("load_a", "file_a") < F.struct("load_b", "file_b")
    return (pairs.join(first, F.col("a.file") == F.col("file_a")).join(second, F.col("b.file") == F.col("file_b"))
            .select(F.when(a_first, F.col("file_b")).otherwise(F.col("file_a")).alias("file_name"),
                    F.when(a_first, F.col("file_a")).otherwise(F.col("file_b")).alias("earlier_file_name"),
                    "shared_rows", (F.col("shared_rows") / F.col("a.n")).alias("share")))
