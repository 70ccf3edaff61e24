"""Profiles of the fact table: NULLs, dimension values, load ledger, copies.

Each profile is one scan of the pruned columns followed by one aggregation;
fan-out (one row per dimension, say) happens before the map-side partial
aggregate, so only distinct keys cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.llm.common import broadcast_if_small, checkpointed
from spendlake.operators.kpi import spend_sum
from spendlake.schema import DIMENSIONS, FACT_COLUMNS, REQUIRED_COLUMNS


def null_profile(facts: DataFrame) -> DataFrame:
    """Per column: the table's row count and how many rows are NULL there."""
    counts = facts.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(c).alias(c) for c in FACT_COLUMNS])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("present"))
                      for c in FACT_COLUMNS])
    return (counts.select("rows", F.inline(pairs))
            .select("column_name", "rows", (F.col("rows") - F.col("present")).alias("nulls")))


def dimension_value_counts(facts: DataFrame) -> DataFrame:
    """Every distinct value of each dimension with its row count and spend.

    Values compare exactly: case variants, blanks and NULL are separate.
    """
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).alias("value")) for d in DIMENSIONS])
    long = facts.select("spend", F.inline(pairs))
    return long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("rows"), spend_sum().alias("spend"))


def load_ledger(facts: DataFrame) -> DataFrame:
    """Per loaded file name: rows contributed, load times and activity dates."""
    return facts.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("load_date").alias("first_load"), F.max("load_date").alias("last_load"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def load_run_totals(facts: DataFrame) -> DataFrame:
    """Per load run (one ``load_date`` value): files, rows and spend inserted."""
    return facts.groupBy("load_date").agg(
        F.countDistinct("source_file_name").alias("files"),
        F.count(F.lit(1)).alias("rows"), spend_sum().alias("spend"))


def row_hashes(df: DataFrame, cols) -> tuple:
    """Two independent 64-bit hashes of a row's ``cols``; NULL equals NULL, numbers count by value."""
    # -0.0 and 0.0 are the same number; give them the same bits.
    normal = [F.when(F.col(c) == 0, F.lit(0.0)).otherwise(F.col(c)) if c == "spend" else F.col(c)
              for c in cols]
    # Row hashes skip NULL inputs, so hash which columns are NULL as well.
    null_mask = sum((F.col(c).isNull().cast("int") * (1 << i) for i, c in enumerate(cols)), F.lit(0))
    h1 = F.xxhash64(null_mask, *normal)
    h2 = F.xxhash64(F.lit("content"), null_mask, *normal)
    return h1, h2


def content_fingerprints(facts: DataFrame, cols=REQUIRED_COLUMNS) -> DataFrame:
    """Per file, an order-independent fingerprint of the multiset of its rows.

    Two independent 64-bit row hashes are summed per file in 32-bit halves
    (so the sums never overflow), together with the row count: equal
    multisets always give equal fingerprints, and unequal ones collide with
    negligible probability.  The work is one aggregation by file name.
    """
    h1, h2 = row_hashes(facts, cols)
    low = F.lit(0xFFFFFFFF)
    hashed = facts.select("source_file_name", "load_date", h1.alias("h1"), h2.alias("h2"))
    return hashed.groupBy("source_file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("load_date").alias("first_load"),
        F.array(F.count(F.lit(1)),
                F.sum(F.shiftrightunsigned("h1", 32)), F.sum(F.col("h1").bitwiseAND(low)),
                F.sum(F.shiftrightunsigned("h2", 32)), F.sum(F.col("h2").bitwiseAND(low))).alias("fingerprint"))


def duplicate_loaded_files(facts: DataFrame) -> DataFrame:
    """Loaded files whose rows repeat an earlier file's content under a new name.

    Files with equal content form a class; its original is the member loaded
    first (ties to the smaller name).  One row per other member, with the
    member's row count.
    """
    same_content = Window.partitionBy("fingerprint")
    original = F.min_by("source_file_name", F.struct("first_load", "source_file_name")).over(same_content)
    return (content_fingerprints(facts).withColumn("original_file_name", original)
            .where(F.col("source_file_name") != F.col("original_file_name"))
            .select(F.col("source_file_name").alias("file_name"), "original_file_name", "rows"))


def split_reloaded_files(facts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of files that :func:`duplicate_loaded_files` does not list, and those of the files that it lists.

    The list is made once and sent to every executor, so the facts themselves are not shuffled.
    """
    again = broadcast_if_small(checkpointed(duplicate_loaded_files(facts).select(F.col("file_name").alias("source_file_name"))))
    return tuple(facts.join(again, "source_file_name", how).select(*facts.columns) for how in ("left_anti", "left_semi"))


def reconcile_files(checks: DataFrame, file_rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Landing files against the fact rows loaded under their names, as multisets of the ten data columns.

    ``checks`` has the files to compare (``file_name``, ``status``), ``file_rows`` the typed rows of the accepted ones.
    NULL equals NULL.  Per file: its rows on either side and those without a counterpart on the other; a file that was
    not accepted is ``unreadable`` and has only its loaded rows counted.
    """
    loaded = (facts.withColumnRenamed("source_file_name", "file_name").join(checks.select("file_name"), "file_name", "left_semi"))
    sides = (file_rows.select("file_name", *REQUIRED_COLUMNS, F.lit(1).alias("in_file"), F.lit(0).alias("in_table"))
             .unionByName(loaded.select("file_name", *REQUIRED_COLUMNS, F.lit(0).alias("in_file"), F.lit(1).alias("in_table"))))
    per_row = sides.groupBy("file_name", *REQUIRED_COLUMNS).agg(F.sum("in_file").alias("a"), F.sum("in_table").alias("b"))
    per_file = per_row.groupBy("file_name").agg(
        F.sum("a").alias("file_rows"), F.sum("b").alias("loaded_rows"),
        F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("not_loaded"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("not_in_file"))
    readable = F.col("status") == "accepted"
    same = (F.col("not_loaded") == 0) & (F.col("not_in_file") == 0)
    return checks.select("file_name", "status").join(per_file, "file_name").select(
        "file_name", F.when(~readable, "unreadable").when(same, "same").otherwise("changed").alias("status"),
        F.when(readable, F.col("file_rows")).alias("file_rows"), "loaded_rows",
        *[F.when(readable, F.col(c)).alias(c) for c in ("not_loaded", "not_in_file")])


def approx_distinct_campaigns(facts: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct campaigns per platform and month (HyperLogLog++)."""
    return (facts.where(F.col("date").isNotNull())
            .groupBy("platform", F.trunc("date", "month").alias("month"))
            .agg(F.approx_count_distinct("campaign", relative_error).alias("campaigns")))


def approx_spend_quantiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 90th percentile of row-level spend per platform.

    The quantile sketch's rank error is at most ``1 / accuracy``.
    """
    q = F.percentile_approx("spend", [0.5, 0.9], accuracy)
    return (facts.where(F.col("spend").isNotNull())
            .groupBy("platform")
            .agg(F.count("spend").alias("rows"), q.alias("q"))
            .select("platform", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))
