"""How many different campaigns or accounts were active in any range of days, from stored summaries.

The summary holds a sketch of distinct values (HyperLogLog) for every run of 1,
2, 4, 8... days that have rows.  Merging a value twice changes nothing, so two
runs that overlap cover any range exactly: an answer reads two rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Base-2 logarithm of a sketch's size; 14 keeps estimates within 5 per cent by six standard errors.
PRECISION = 14


def write_activity_summary(facts: DataFrame, path: str, columns: tuple[str, ...] = ("campaign", "account")) -> None:
    """Write the summary of ``facts`` to ``path``, one folder for each length of run (``level``, as a power of two).

    ``day`` numbers the days that have rows; ``first_date`` to ``before_date`` are the calendar days up to the next such day.
    """
    spark = facts.sparkSession
    daily = facts.where(F.col("date").isNotNull()).groupBy("date").agg(*(F.hll_sketch_agg(c, F.lit(PRECISION)).alias(c) for c in columns))
    in_order = Window.orderBy("date")                        # one short row for each day
    days = daily.select("date").select("date", F.row_number().over(in_order).alias("day"), F.lead("date").over(in_order).alias("before_date"))
    daily.join(days, "date").select("day", F.col("date").alias("first_date"), "before_date", *columns).write.parquet(f"{path}/level=0")
    runs = spark.read.parquet(f"{path}/level=0").select("day", *columns)
    n_days, level = runs.count(), 0
    while 2 << level <= n_days:
        half, level = 1 << level, level + 1
        later = runs.withColumn("day", F.col("day") - half)
        both = runs.unionByName(later).where(F.col("day").between(1, n_days - 2 * half + 1))
        both.groupBy("day").agg(*(F.hll_union_agg(c).alias(c) for c in columns)).write.parquet(f"{path}/level={level}")
        runs = spark.read.parquet(f"{path}/level={level}")


def distinct_counts(ranges: DataFrame, path: str, columns: tuple[str, ...] = ("campaign", "account")) -> DataFrame:
    """``ranges`` (``range_start``, ``range_end``, both inclusive) with the number of distinct values of each column, as estimated.

    Only the summary at ``path`` is read.  Equal ranges get equal numbers, and ranges without rows 0.
    """
    spark = ranges.sparkSession
    stored = spark.read.option("mergeSchema", "true").parquet(path)
    last = F.coalesce(F.date_sub("before_date", 1), F.col("first_date"))
    calendar = (spark.read.parquet(f"{path}/level=0").select("day", "first_date", F.explode(F.sequence("first_date", last)).alias("date")))
    begins = calendar.select(F.col("date").alias("from_date"), (F.col("day") + (F.col("date") != F.col("first_date")).cast("int")).alias("from_day"))
    ends = calendar.select(F.col("date").alias("to_date"), F.col("day").alias("to_day"))
    whole = calendar.agg(F.min("date"), F.max("date")).first()
    wanted = ranges.select("range_start", "range_end").distinct()
    if whole[0] is None:
        return ranges.select("*", *(F.lit(0).cast("bigint").alias(c + "s") for c in columns))
    placed = (wanted.withColumn("from_date", F.greatest("range_start", F.lit(whole[0]))).withColumn("to_date", F.least("range_end", F.lit(whole[1])))
              .join(begins, "from_date").join(ends, "to_date").where(F.col("from_day") <= F.col("to_day"))
              .withColumn("level", F.floor(F.log2(F.col("to_day") - F.col("from_day") + 1)).cast("int")))
    runs = placed.select("range_start", "range_end", "level", F.explode(F.array(
        "from_day", F.col("to_day") - F.expr("shiftleft(1, level)") + 1)).alias("day"))
    counted = (runs.join(stored.select("level", "day", *columns), ["level", "day"]).groupBy("range_start", "range_end")
               .agg(*(F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c + "s") for c in columns)))
    return ranges.join(counted, ["range_start", "range_end"], "left").fillna(0, [c + "s" for c in columns])
